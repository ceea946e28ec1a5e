-- uses: clean_injuries, name_matches
SELECT current_club AS team, count(*) AS players,
       count(*) FILTER (outcome = 1) AS pass_1,
       count(*) FILTER (outcome = 2) AS pass_2,
       count(*) FILTER (outcome = 3) AS pass_3,
       count(*) FILTER (outcome IS NULL) AS unmatched,
       count(outcome) / count(*) AS match_rate
FROM (SELECT first_name, second_name, current_club, min(match_pass) AS outcome
      FROM clean_injuries LEFT JOIN name_matches USING (injury_id)
      GROUP BY ALL)
GROUP BY current_club
