-- uses: clean_injuries
SELECT nullif(first_name, '') AS first_name, nullif(second_name, '') AS second_name,
       nullif(current_club, '') AS current_club, season, nullif(injury, '') AS injury,
       date_from_day, date_from_mon, date_from_year, date_from, days_injured, games_missed
FROM clean_injuries
WHERE season IS NOT NULL AND date_until IS NULL
