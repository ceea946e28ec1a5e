SELECT id, fixture, team, kickoff_time, round, team_h_score, team_a_score, minutes, bonus, total_points
FROM (SELECT DISTINCT * EXCLUDE (row_seq, loaded_at) FROM gameweeks)
