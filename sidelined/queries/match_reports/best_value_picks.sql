-- uses: dim_players
SELECT player_position,
       row_number() OVER (PARTITION BY player_position
                          ORDER BY round(predicted_points / current_value, 9) DESC, player_id)::INT AS pick_no,
       player_id, player_name, injury_risk, current_value, predicted_points,
       predicted_points / current_value AS points_per_value
FROM dim_players
WHERE player_position IS NOT NULL AND predicted_points IS NOT NULL AND current_value > 0 AND injury_risk <= 5
QUALIFY pick_no <= 10
