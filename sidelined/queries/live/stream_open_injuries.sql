-- uses: dated_injuries
SELECT DISTINCT site_id, injury, started AS date_from, upload_time AS scraped_at,
       (DATE '2023-01-01' - started)::INT AS days_out
FROM (FROM dated_injuries WHERE site_id <> 'NA' QUALIFY upload_time = max(upload_time) OVER (PARTITION BY site_id))
WHERE date_until = '-' AND started IS NOT NULL AND injury <> 'NA'
