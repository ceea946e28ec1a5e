SELECT id, fixture, row_seq, team, round, team_h_score, team_a_score, minutes, bonus, total_points,
       CASE WHEN loaded_at < TIMESTAMPTZ '2022-11-01 00:00:00+00' THEN 'kept'
            WHEN min(loaded_at) OVER versions < TIMESTAMPTZ '2022-11-01 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS action
FROM gameweeks
WHERE fixture IS NOT NULL
WINDOW versions AS (PARTITION BY id, fixture)
QUALIFY row_seq = max(row_seq) OVER versions
