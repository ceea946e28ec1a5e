-- The last version of each player's row for each fixture.
FROM gameweeks
WHERE fixture IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY id, fixture)
