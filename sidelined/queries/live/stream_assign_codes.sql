-- uses: clean_injuries, assign_player_codes
SELECT injury_id, first_name, second_name, current_club AS team, injury, date_from, code, match_pass
FROM clean_injuries
LEFT JOIN (SELECT injury_id, code, match_pass FROM assign_player_codes) USING (injury_id)
