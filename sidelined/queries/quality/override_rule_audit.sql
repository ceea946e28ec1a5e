-- uses: clean_injuries, name_matches
WITH players AS (
    SELECT first_name, second_name, current_club, list(DISTINCT code) AS codes
    FROM clean_injuries
    JOIN (FROM name_matches QUALIFY match_pass = min(match_pass) OVER (PARTITION BY injury_id)) USING (injury_id)
    GROUP BY ALL
), hits AS (
    SELECT rule_id, codes <> [code] AS differs,
           rule_id = max(rule_id) OVER (PARTITION BY first_name, second_name, current_club) AS wins
    FROM players
    JOIN code_overrides ON name_field = 'first_name' AND name_value = first_name
                        OR name_field = 'second_name' AND name_value = second_name
)
SELECT rule_id, name_field, name_value, code,
       count(wins) AS players_hit,
       count(*) FILTER (wins) AS players_decided,
       count(*) FILTER (wins AND differs) AS players_recoded,
       CASE WHEN players_hit = 0 THEN 'unused'
            WHEN players_decided = 0 THEN 'shadowed'
            WHEN players_recoded = 0 THEN 'redundant'
            WHEN players_decided > 1 THEN 'too_broad'
            ELSE 'useful' END AS verdict
FROM code_overrides LEFT JOIN hits USING (rule_id)
GROUP BY rule_id, name_field, name_value, code
