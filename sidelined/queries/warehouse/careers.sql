-- uses: assign_player_codes
-- One row per code and biography, with the games missed per adult year; a code keeps its first.
SELECT *,
       CASE WHEN age <> 18 THEN round_even(missed / (age - 18), 0) WHEN missed > 0 THEN 'inf'::DOUBLE END AS rate,
       first_injury_id = min(first_injury_id) OVER (PARTITION BY code) AS kept
FROM (SELECT code, first_name, second_name, team AS current_club, dob_day, dob_mon, dob_year, dob, age,
             height, nationality, int_caps, int_goals,
             coalesce(sum(games_missed), 0) AS missed, min(injury_id) AS first_injury_id
      FROM assign_player_codes
      WHERE age IS NOT NULL
      GROUP BY ALL)
