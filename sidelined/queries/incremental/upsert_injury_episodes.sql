-- uses: injury_episodes
SELECT site_id, injury, date_from, date_until, is_open, injury_id, first_seen, last_seen,
       CASE WHEN last_seen < TIMESTAMPTZ '2022-12-20 00:00:00+00' THEN 'kept'
            WHEN first_seen < TIMESTAMPTZ '2022-12-20 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS action
FROM injury_episodes
