-- uses: dated_injuries, covered_seasons
SELECT injury_id,
       born AS dob,
       CASE WHEN regexp_full_match(height, '[0-9]{1,9}') THEN height::INT END AS height,
       nullif(nationality, 'NA') AS nationality,
       CASE WHEN coalesce(int_caps, 'NA') = 'NA' THEN 0
            WHEN regexp_full_match(int_caps, '[0-9]{1,9}') THEN int_caps::INT END AS int_caps,
       CASE WHEN coalesce(int_goals, 'NA') = 'NA' THEN 0
            WHEN regexp_full_match(int_goals, '[0-9]{1,9}') THEN int_goals::INT END AS int_goals,
       short_name AS current_club,
       CASE WHEN season IN (FROM covered_seasons) THEN '20' || season END AS season,
       nullif(injury, 'NA') AS injury,
       started AS date_from,
       ended AS date_until,
       CASE WHEN regexp_full_match(days, '[0-9]{1,9}[ days]*')
            THEN regexp_extract(days, '[0-9]+')::INT END AS days_injured,
       CASE WHEN games_missed IN ('?', '-') THEN 0
            WHEN regexp_full_match(games_missed, '[0-9]{1,9}') THEN games_missed::INT END AS games_missed,
       split_part(trimmed, ' ', 1) AS first_name,
       CASE WHEN contains(trimmed, ' ') THEN substr(trimmed, strpos(trimmed, ' ') + 1) END AS second_name,
       day(born)::INT AS dob_day, month(born)::INT AS dob_mon, year(born)::INT AS dob_year,
       round_even((DATE '2023-01-01' - born) / 365.2425, 0)::INT AS age,
       day(started)::INT AS date_from_day, month(started)::INT AS date_from_mon,
       year(started)::INT AS date_from_year,
       day(ended)::INT AS date_until_day, month(ended)::INT AS date_until_mon,
       year(ended)::INT AS date_until_year
FROM (SELECT *, regexp_replace(player, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed
      FROM dated_injuries) AS raw
LEFT JOIN club_aliases ON site_name = nullif(raw.current_club, 'NA')
WHERE player <> 'NA'
