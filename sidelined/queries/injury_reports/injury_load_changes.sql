WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY upload_time DESC) AS scrape
    FROM raw_injuries
    WHERE site_id <> 'NA'
), entries AS (
    FROM aged
    WHERE injury <> 'NA' AND date_from <> 'NA' AND site_id IN (SELECT site_id FROM aged WHERE scrape = 2)
    QUALIFY injury_id = max(injury_id) OVER (PARTITION BY site_id, scrape, injury, date_from)
)
SELECT site_id, injury, date_from,
       CASE WHEN older.injury_id IS NULL THEN 'added'
            WHEN newer.injury_id IS NULL THEN 'removed'
            WHEN older.date_until IS DISTINCT FROM newer.date_until OR older.days IS DISTINCT FROM newer.days
                 OR older.games_missed IS DISTINCT FROM newer.games_missed THEN 'changed' END AS change,
       older.date_until AS old_date_until, newer.date_until AS new_date_until,
       older.days AS old_days, newer.days AS new_days,
       older.games_missed AS old_games_missed, newer.games_missed AS new_games_missed
FROM (FROM entries WHERE scrape = 2) AS older
FULL JOIN (FROM entries WHERE scrape = 1) AS newer USING (site_id, injury, date_from)
WHERE change IS NOT NULL
