-- uses: careers
SELECT check_name, key_value, count(*) AS versions
FROM (SELECT 'player_prices' AS check_name, code AS key_value FROM player_prices
      UNION ALL SELECT 'point_predictions', player_id FROM point_predictions
      UNION ALL SELECT 'player_bios', code FROM careers
      UNION ALL SELECT 'dim_players', id
                FROM (SELECT DISTINCT id, first_name, second_name, position, code FROM gameweeks))
GROUP BY check_name, key_value
HAVING versions > 1
