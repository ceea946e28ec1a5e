-- uses: numbered_gameweeks, player_bios_risk
SELECT performance_id, date AS date_id, id AS player_id,
       played.first_name || ' ' || played.second_name AS player_name,
       team, team_id, fixture_id, home_team, away_team, total_points,
       age, height, nationality, int_caps, int_goals, injury_risk, now_cost
FROM numbered_gameweeks AS played
LEFT JOIN player_bios_risk USING (code)
LEFT JOIN (SELECT DISTINCT * FROM player_prices) USING (code)
