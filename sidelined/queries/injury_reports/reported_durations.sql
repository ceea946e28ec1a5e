-- All the durations that the estimated quantiles are taken from, in order, per season and overall.
SELECT if(grouping(season) = 1, 'total', 'season') AS level, coalesce(season, 'all') AS season,
       list_sort(list(regexp_extract(days, '[0-9]+')::INT)) AS durations
FROM raw_injuries
WHERE season <> 'NA' AND regexp_full_match(days, '[0-9]{1,9}[ days]*')
GROUP BY ROLLUP (season)
HAVING count(*) > 0
