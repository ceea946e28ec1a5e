-- uses: roster
SELECT key_kind, team, name_1, name_2, count(*) AS roster_rows, count(DISTINCT code) AS codes,
       min(code) AS min_code, max(code) AS max_code
FROM (SELECT 'full_name' AS key_kind, team, first_name AS name_1, second_name AS name_2, code FROM roster
      UNION ALL SELECT 'web_name', team, web_name, NULL, code FROM roster)
GROUP BY key_kind, team, name_1, name_2
HAVING roster_rows > 1
