-- uses: clean_injuries
SELECT injury_id,
       CASE WHEN season IS NULL THEN 'no_history' WHEN date_until IS NULL THEN 'open' ELSE 'closed' END AS route,
       first_name, second_name, current_club, age, season, injury, date_from, date_until,
       days_injured, games_missed
FROM clean_injuries
