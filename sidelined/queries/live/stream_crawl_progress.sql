SELECT CASE WHEN contains(url, '/wettbewerb/') THEN 'league' WHEN contains(url, '/verein/') THEN 'team'
            WHEN contains(url, '/verletzungen/') THEN 'injuries' ELSE 'other' END AS kind,
       to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS window_start,
       count(*) AS fetches, count(*) FILTER (http_status IS DISTINCT FROM 200 OR html IS NULL) AS failures,
       coalesce(sum(length(html)), 0)::BIGINT AS html_chars
FROM crawl_pages
GROUP BY kind, window_start
