-- uses: fct_performance, dim_players
SELECT player_position, injury_risk::INT AS injury_risk, count(DISTINCT player_id) AS players,
       count(*) AS fact_rows, avg(coalesce(minutes, 0)) AS mean_minutes,
       avg((coalesce(minutes, 0) = 0)::INT) AS unused_share,
       90 * coalesce(sum(total_points), 0) / nullif(sum(minutes), 0) AS points_per_90
FROM fct_performance JOIN dim_players USING (player_id)
GROUP BY player_position, injury_risk
