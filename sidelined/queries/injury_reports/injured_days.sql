-- uses: injury_episodes
-- One row per episode and day that it covers.
SELECT site_id, club, date_from, date_from + unnest(range(last_day - date_from + 1))::INT AS day
FROM injury_episodes
WHERE last_day >= date_from
