-- uses: player_bios_risk
SELECT id AS player_id, listed.first_name || ' ' || listed.second_name AS player_name,
       age::DOUBLE AS age, height::DOUBLE AS height, nationality,
       int_caps::DOUBLE AS int_caps, int_goals::DOUBLE AS int_goals, injury_risk::DOUBLE AS injury_risk,
       position AS player_position, now_cost / 10 AS current_value,
       (SELECT max(predicted_points) FROM point_predictions AS forecast
        WHERE forecast.player_id = id AND NOT isnan(predicted_points)) AS predicted_points
FROM (FROM gameweeks QUALIFY row_seq = min(row_seq) OVER (PARTITION BY id)) AS listed
LEFT JOIN player_bios_risk USING (code)
LEFT JOIN (SELECT DISTINCT * FROM player_prices) USING (code)
