-- uses: clean_injuries
FROM (SELECT injury_id,
             unnest([CASE WHEN date_until < date_from THEN 'ends_before_start' END,
                     CASE WHEN date_from > DATE '2023-01-01' THEN 'starts_in_future' END,
                     CASE WHEN date_from < dob THEN 'starts_before_birth' END,
                     CASE WHEN year(date_from) - season[1:4]::INT NOT IN (0, 1) THEN 'starts_outside_season' END,
                     CASE WHEN date_from <= date_until AND days_injured - (date_until - date_from) NOT IN (0, 1)
                          THEN 'days_disagree_with_dates' END]) AS problem,
             dob, season, date_from, date_until, days_injured
      FROM clean_injuries)
WHERE problem IS NOT NULL
