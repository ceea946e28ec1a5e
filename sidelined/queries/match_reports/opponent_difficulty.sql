-- uses: current_gameweeks
SELECT opponent_team, position, count(*) AS appearances, avg(total_points) AS mean_points,
       avg((total_points >= 10)::INT) AS haul_share, mean_points / nullif(usual, 0) AS relative_points
FROM (SELECT *, avg(total_points) OVER (PARTITION BY position) AS usual
      FROM current_gameweeks
      WHERE minutes > 0 AND opponent_team IS NOT NULL AND position IS NOT NULL AND total_points IS NOT NULL)
GROUP BY opponent_team, position, usual
