-- uses: dated_injuries
SELECT injury_id, column_name, raw_value,
       if(column_name IN ('dob', 'date_from', 'date_until'), 'bad_date', 'bad_number') AS reason
FROM dated_injuries
UNPIVOT (raw_value FOR column_name IN (dob, date_from, date_until, height, int_caps, int_goals, days, games_missed))
WHERE raw_value <> 'NA' AND NOT CASE column_name
    WHEN 'dob' THEN born IS NOT NULL
    WHEN 'date_from' THEN started IS NOT NULL
    WHEN 'date_until' THEN ended IS NOT NULL OR raw_value = '-'
    WHEN 'days' THEN regexp_full_match(raw_value, '[0-9]{1,9}[ days]*')
    WHEN 'games_missed' THEN regexp_full_match(raw_value, '[0-9]{1,9}|[?-]')
    ELSE regexp_full_match(raw_value, '[0-9]{1,9}') END
