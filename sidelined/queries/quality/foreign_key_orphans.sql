SELECT check_name, missing_value, count(*) AS row_count
FROM (SELECT 'gameweeks.date' AS check_name, date::VARCHAR AS missing_value
      FROM gameweeks ANTI JOIN calendar_days ON date = date_actual
      UNION ALL SELECT 'gameweeks.code', code::VARCHAR FROM gameweeks ANTI JOIN player_prices USING (code)
      UNION ALL SELECT 'gameweeks.team', team FROM gameweeks ANTI JOIN club_aliases ON team = short_name
      UNION ALL SELECT 'point_predictions.player_id', player_id::VARCHAR
                FROM point_predictions ANTI JOIN gameweeks ON player_id = id
      UNION ALL SELECT 'code_overrides.code', code::VARCHAR FROM code_overrides ANTI JOIN gameweeks USING (code))
WHERE missing_value IS NOT NULL
GROUP BY check_name, missing_value
