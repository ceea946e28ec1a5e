-- uses: dated_injuries
-- Each injury as last scraped. last_day is its end, or the day of the run while it is open.
SELECT site_id, injury, started AS date_from, ended AS date_until,
       raw.date_until IS NOT DISTINCT FROM '-' AS is_open,
       if(is_open, DATE '2023-01-01', ended) AS last_day,
       short_name AS club, injury_id,
       min(upload_time) OVER (PARTITION BY site_id, injury, started) AS first_seen, upload_time AS last_seen
FROM dated_injuries AS raw
LEFT JOIN club_aliases ON site_name = current_club
WHERE site_id <> 'NA' AND injury <> 'NA' AND started IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, injury, started ORDER BY upload_time DESC, injury_id DESC) = 1
