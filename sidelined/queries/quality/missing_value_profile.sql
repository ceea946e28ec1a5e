SELECT *, row_count - null_count - na_count - dash_count - question_count - blank_count AS other_count
FROM (SELECT column_name, count(injury_id) AS row_count,
             count(injury_id) FILTER (cell IS NULL) AS null_count,
             count(*) FILTER (cell = 'NA') AS na_count,
             count(*) FILTER (cell = '-') AS dash_count,
             count(*) FILTER (cell = '?') AS question_count,
             count(*) FILTER (regexp_full_match(cell, '[ \t\r\n]*')) AS blank_count
      FROM (DESCRIBE raw_injuries)
      LEFT JOIN (FROM raw_injuries
                 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (injury_id, upload_time)))))
          USING (column_name)
      WHERE column_type = 'VARCHAR'
      GROUP BY column_name)
