-- uses: dated_injuries, assign_player_codes, recovery_time_by_injury
SELECT site_id, injury, date_from, code, (DATE '2023-01-01' - date_from)::INT AS days_out,
       date_from + median_days AS expected_return, expected_return < DATE '2023-01-01' AS overdue
FROM (SELECT site_id, latest.injury, started AS date_from, min(code) AS code
      FROM (FROM dated_injuries
            WHERE site_id <> 'NA'
            QUALIFY upload_time = max(upload_time) OVER (PARTITION BY site_id)) AS latest
      LEFT JOIN assign_player_codes USING (injury_id)
      WHERE latest.date_until = '-' AND started IS NOT NULL AND latest.injury <> 'NA' AND player <> 'NA'
      GROUP BY ALL)
LEFT JOIN recovery_time_by_injury
    ON injury_kind = translate(regexp_replace(injury, '^ +| +$', '', 'g'),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
