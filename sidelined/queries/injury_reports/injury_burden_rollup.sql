-- uses: injury_episodes
SELECT CASE grouping(club, start_year) WHEN 0 THEN 'club_year' WHEN 1 THEN 'club' ELSE 'total' END AS level,
       club, start_year, count(*) AS episodes, count(DISTINCT site_id) AS players,
       sum(if(date_until >= date_from, date_until - date_from, 0))::BIGINT AS days_out
FROM (SELECT *, year(date_from)::INT AS start_year FROM injury_episodes)
GROUP BY ROLLUP (club, start_year)
HAVING count(*) > 0
