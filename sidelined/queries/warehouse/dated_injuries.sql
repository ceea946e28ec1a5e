-- The raw injury rows with their three dates read: born, started and ended.
SELECT *,
       CASE WHEN regexp_full_match(dob, '[A-Z][a-z]{2}[0-9]{1,2},[0-9]{4}') AND dob NOT LIKE '%0000'
            THEN try_strptime(dob, '%b%d,%Y')::DATE END AS born,
       CASE WHEN regexp_full_match(date_from, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}') AND date_from NOT LIKE '%0000'
            THEN try_strptime(date_from, '%b %d, %Y')::DATE END AS started,
       CASE WHEN regexp_full_match(date_until, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}') AND date_until NOT LIKE '%0000'
            THEN try_strptime(date_until, '%b %d, %Y')::DATE END AS ended
FROM raw_injuries
