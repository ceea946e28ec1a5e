-- uses: current_gameweeks
SELECT id AS player_id, fixture, kickoff_time,
       avg(coalesce(total_points, 0)) OVER (played ROWS 4 PRECEDING) AS form_points,
       sum(coalesce(minutes, 0)) OVER (played ROWS 4 PRECEDING)::BIGINT AS form_minutes,
       sum(coalesce(total_points, 0)) OVER played::BIGINT AS running_points
FROM current_gameweeks
WHERE kickoff_time IS NOT NULL
WINDOW played AS (PARTITION BY id ORDER BY kickoff_time, row_seq)
