SELECT *,
       row_number() OVER (PARTITION BY fixture ORDER BY first_row_seq) = 1 AS kept,
       row_number() OVER (PARTITION BY fixture ORDER BY row_count DESC, first_row_seq) = 1 AS most_common
FROM (SELECT fixture, team_h_score, team_a_score, round, count(*) AS row_count, min(row_seq) AS first_row_seq
      FROM gameweeks
      WHERE fixture IS NOT NULL
      GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY fixture) > 1
