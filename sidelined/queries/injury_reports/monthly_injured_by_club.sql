-- uses: injured_days
SELECT club, date_trunc('month', day)::DATE AS month_start, count(DISTINCT site_id) AS players,
       count(*) AS player_days, max(out_that_day) AS peak_players
FROM (SELECT *, count(*) OVER (PARTITION BY club, day) AS out_that_day
      FROM (SELECT DISTINCT club, site_id, day FROM injured_days)
      WHERE club IS NOT NULL AND day IN (FROM calendar_days))
GROUP BY club, month_start
