SELECT url, page_id, fetched_at, length(html)::INT AS html_chars,
       CASE WHEN fetched_at < TIMESTAMPTZ '2022-12-28 00:00:00+00' THEN 'kept'
            WHEN min(fetched_at) OVER (PARTITION BY url) < TIMESTAMPTZ '2022-12-28 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS action
FROM crawl_pages
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
