SELECT *, row_count = 0 AS is_empty
FROM (SELECT 'crawl_pages' AS source, count(*) AS row_count, count(DISTINCT url) AS entities,
             max(fetched_at) AS newest
      FROM crawl_pages
      UNION ALL SELECT 'raw_injuries', count(*), count(DISTINCT site_id), max(upload_time) FROM raw_injuries
      UNION ALL SELECT 'gameweeks', count(*), count(DISTINCT id), max(loaded_at) FROM gameweeks
      UNION ALL SELECT 'player_prices', count(*), count(DISTINCT code), NULL FROM player_prices
      UNION ALL SELECT 'point_predictions', count(*), count(DISTINCT player_id), NULL FROM point_predictions
      UNION ALL SELECT 'calendar_days', count(*), count(DISTINCT date_actual), NULL FROM calendar_days)
