-- Every match with its last reported score, once from each side's point of view.
WITH matches AS (
    SELECT string_split(fixture, '-') AS sides, team_h_score, team_a_score
    FROM gameweeks
    WHERE team_h_score IS NOT NULL AND team_a_score IS NOT NULL
      AND len(sides) = 2 AND sides[1] <> '' AND sides[2] <> '' AND sides[1] <> sides[2]
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY fixture)
)
SELECT sides[1] AS club, sides[2] AS opponent, team_h_score AS scored, team_a_score AS conceded FROM matches
UNION ALL
SELECT sides[2], sides[1], team_a_score, team_h_score FROM matches
