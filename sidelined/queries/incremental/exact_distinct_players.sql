-- The true numbers behind the estimates of distinct players.
SELECT ['both', 'season', 'nationality', 'total'][grouping(season, nationality) + 1] AS level,
       coalesce(season, 'all') AS season, coalesce(nationality, 'all') AS nationality,
       count(*) AS row_count, count(DISTINCT site_id) AS players
FROM raw_injuries
WHERE site_id <> 'NA' AND season <> 'NA' AND nationality <> 'NA'
GROUP BY CUBE (season, nationality)
HAVING count(*) > 0
