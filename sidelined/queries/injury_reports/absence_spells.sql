-- uses: injured_days
SELECT site_id, min(day) AS spell_from, max(day) AS spell_until, count(DISTINCT day)::INT AS days_out,
       count(*) FILTER (day = date_from) AS episodes
FROM (SELECT *, day - dense_rank() OVER (PARTITION BY site_id ORDER BY day)::INT AS spell FROM injured_days)
GROUP BY site_id, spell
