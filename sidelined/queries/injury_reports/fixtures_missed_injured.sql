-- uses: closed_injuries, current_gameweeks
SELECT code, date_from, date_until, count(*) AS fixtures,
       count(*) FILTER (minutes = 0) AS missed, count(*) FILTER (minutes > 0) AS played, reported_missed
FROM (SELECT code, date_from, date_until, max(games_missed) AS reported_missed FROM closed_injuries GROUP BY ALL)
JOIN current_gameweeks USING (code)
WHERE date BETWEEN date_from AND date_until
GROUP BY code, date_from, date_until, reported_missed
