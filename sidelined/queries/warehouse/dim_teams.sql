-- uses: numbered_gameweeks
SELECT DISTINCT team_id, team FROM numbered_gameweeks
