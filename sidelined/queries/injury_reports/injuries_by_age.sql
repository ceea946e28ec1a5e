-- uses: injury_episodes, dated_injuries
SELECT age, count(*) AS episodes, count(DISTINCT site_id) AS players,
       avg(date_until - date_from) FILTER (date_until >= date_from) AS mean_days
FROM (SELECT episode.*,
             (year(started) - year(born) - (strftime(started, '%m%d') < strftime(born, '%m%d'))::INT)::INT AS age
      FROM injury_episodes AS episode JOIN dated_injuries USING (injury_id))
WHERE age >= 0
GROUP BY age
