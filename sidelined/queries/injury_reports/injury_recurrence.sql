-- uses: injury_episodes
SELECT *, (date_from - previous_until)::INT AS gap_days, coalesce(gap_days BETWEEN 0 AND 60, false) AS relapse
FROM (SELECT site_id, injury, date_from, row_number() OVER history::INT AS occurrence,
             lag(date_until) OVER history AS previous_until
      FROM injury_episodes
      WINDOW history AS (PARTITION BY site_id, injury ORDER BY date_from))
WHERE occurrence > 1
