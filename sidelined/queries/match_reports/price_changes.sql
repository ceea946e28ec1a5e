-- uses: current_gameweeks
SELECT id AS player_id, fixture, kickoff_time, lag(value) OVER played / 10 AS old_price, value / 10 AS new_price,
       (value::BIGINT - first(value) OVER played) / 10 AS change_since_start
FROM current_gameweeks
WHERE kickoff_time IS NOT NULL AND value IS NOT NULL
WINDOW played AS (PARTITION BY id ORDER BY kickoff_time, row_seq)
QUALIFY old_price <> new_price
