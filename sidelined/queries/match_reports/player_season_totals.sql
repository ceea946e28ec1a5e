-- uses: current_gameweeks
SELECT *, 90 * total_points / nullif(minutes, 0) AS points_per_90,
       (rank() OVER (ORDER BY total_points) + (count(*) OVER (PARTITION BY total_points) - 1) / 2)
       / count(*) OVER () AS points_percentile
FROM (SELECT id AS player_id, count(*) AS fixtures, count(*) FILTER (minutes > 0) AS appearances,
             coalesce(sum(minutes), 0)::BIGINT AS minutes,
             coalesce(sum(total_points), 0)::BIGINT AS total_points,
             coalesce(sum(goals_scored), 0)::BIGINT AS goals_scored,
             coalesce(sum(assists), 0)::BIGINT AS assists,
             coalesce(sum(expected_goals) FILTER (NOT isnan(expected_goals)), 0) AS expected_goals
      FROM current_gameweeks
      GROUP BY id)
