-- uses: careers, player_bios_risk
SELECT code, current_club, injury_risk, mean_rank / ranked AS club_percentile,
       round_even(10 * mean_rank / ranked, 0)::INT AS club_risk
FROM (SELECT code, count(rate) OVER (PARTITION BY current_club) AS ranked,
             CASE WHEN rate IS NOT NULL THEN
                 rank() OVER (PARTITION BY current_club ORDER BY rate NULLS LAST)
                 + (count(*) OVER (PARTITION BY current_club, rate) - 1) / 2 END AS mean_rank
      FROM careers
      WHERE kept)
JOIN player_bios_risk USING (code)
