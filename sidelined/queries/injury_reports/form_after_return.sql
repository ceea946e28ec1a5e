-- uses: closed_injuries, current_gameweeks
SELECT code, date_from, date_until,
       min(date) FILTER (date > date_until) AS return_date,
       (return_date - date_until)::INT AS days_to_return,
       list_avg((list(points ORDER BY date DESC, row_seq DESC) FILTER (date < date_from))[:3]) AS points_before,
       list_avg((list(points ORDER BY date, row_seq) FILTER (date > date_until))[:3]) AS points_after
FROM (SELECT DISTINCT code, date_from, date_until FROM closed_injuries WHERE date_from <= date_until)
JOIN (SELECT *, coalesce(total_points, 0) AS points FROM current_gameweeks WHERE minutes > 0) USING (code)
GROUP BY code, date_from, date_until
HAVING min(date) < date_from AND max(date) > date_until
