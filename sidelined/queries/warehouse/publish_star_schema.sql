-- uses: fct_performance, dim_players, dim_teams, dim_fixtures
SELECT team_id, team, count(*) AS fact_rows, count(DISTINCT player_id) AS players,
       count(*) FILTER (home_team = team) AS home_rows, count(injury_risk) AS rated_rows,
       coalesce(sum(total_points), 0)::BIGINT AS total_points
FROM fct_performance
JOIN dim_players USING (player_id)
JOIN dim_teams USING (team_id)
JOIN dim_fixtures USING (fixture_id)
GROUP BY team_id, team
