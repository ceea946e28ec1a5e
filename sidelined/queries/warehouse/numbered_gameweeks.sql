-- Every match row with its numbers in the star and the two sides of its fixture.
SELECT *,
       row_number() OVER (ORDER BY row_seq) AS performance_id,
       dense_rank() OVER (ORDER BY first_of_team) AS team_id,
       dense_rank() OVER (ORDER BY first_of_fixture) AS fixture_id,
       string_split(fixture, '-')[1] AS home_team,
       string_split(fixture, '-')[2] AS away_team
FROM (SELECT *,
             min(row_seq) OVER (PARTITION BY team) AS first_of_team,
             min(row_seq) OVER (PARTITION BY fixture) AS first_of_fixture
      FROM gameweeks)
