-- uses: numbered_gameweeks
SELECT performance_id, date AS date_id, id AS player_id, team_id, fixture_id,
       total_points, minutes, goals_scored, assists, clean_sheets, goals_conceded, own_goals,
       penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps,
       if(isnan(influence), NULL, influence) AS influence,
       if(isnan(creativity), NULL, creativity) AS creativity,
       if(isnan(threat), NULL, threat) AS threat,
       if(isnan(ict_index), NULL, ict_index) AS ict_index,
       starts,
       if(isnan(COLUMNS('^expected_.*')), NULL, COLUMNS('^expected_.*')) AS "\0",
       value / 10 AS value_at_time, transfers_balance,
       if(isnan(selected), NULL, selected) AS selected, transfers_in, transfers_out
FROM numbered_gameweeks
WHERE date IS NULL OR date IN (FROM calendar_days)
