-- uses: clean_injuries, name_matches
SELECT site.* RENAME (current_club AS team),
       coalesce((SELECT arg_max(rule.code, rule_id) FROM code_overrides AS rule
                 WHERE name_field = 'first_name' AND name_value = site.first_name
                    OR name_field = 'second_name' AND name_value = site.second_name), best.code) AS code,
       match_pass
FROM clean_injuries AS site
JOIN (FROM name_matches QUALIFY match_pass = min(match_pass) OVER (PARTITION BY injury_id)) AS best
    USING (injury_id)
