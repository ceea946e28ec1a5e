-- uses: numbered_gameweeks
SELECT fixture_id, home_team, away_team, team_h_score, team_a_score, round
FROM numbered_gameweeks
WHERE row_seq = first_of_fixture
