-- uses: covered_seasons
SELECT column_name, raw_value, count(*) AS row_count, count(DISTINCT nullif(site_id, 'NA')) AS players,
       min(injury_id) AS first_injury_id
FROM raw_injuries UNPIVOT (raw_value FOR column_name IN (current_club, season))
WHERE raw_value <> 'NA'
  AND (column_name = 'season' AND raw_value NOT IN (FROM covered_seasons)
       OR column_name = 'current_club' AND raw_value NOT IN (SELECT site_name FROM club_aliases))
GROUP BY column_name, raw_value
