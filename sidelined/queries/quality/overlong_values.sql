SELECT table_name, row_id, column_name, length(cell)::INT AS char_count
FROM (SELECT 'raw_injuries' AS table_name, injury_id AS row_id, column_name, cell
      FROM raw_injuries UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (injury_id, upload_time))))
      UNION ALL
      SELECT 'gameweeks', row_seq, column_name, cell
      FROM (SELECT *, first_name || ' ' || second_name AS player_name FROM gameweeks)
      UNPIVOT (cell FOR column_name IN
               (first_name, second_name, web_name, team, position, fixture, opponent_team, player_name)))
WHERE length(cell) > 255
