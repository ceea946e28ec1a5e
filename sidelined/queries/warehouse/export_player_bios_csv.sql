-- uses: clean_injuries
SELECT * REPLACE (nullif(first_name, '') AS first_name, nullif(second_name, '') AS second_name,
                  nullif(current_club, '') AS current_club, nullif(nationality, '') AS nationality)
FROM (SELECT DISTINCT first_name, second_name, current_club, dob_day, dob_mon, dob_year, dob, age,
                      height, nationality, int_caps, int_goals
      FROM clean_injuries)
