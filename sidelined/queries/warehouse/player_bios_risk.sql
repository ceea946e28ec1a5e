-- uses: careers
SELECT ranked.* EXCLUDE (missed, first_injury_id, rate, kept, tenths),
       coalesce(injury_risk, round_even(tenths, 0)::INT) AS injury_risk
FROM (SELECT *,
             CASE WHEN rate IS NOT NULL THEN
                 10 * (rank() OVER (ORDER BY rate NULLS LAST) + (count(*) OVER (PARTITION BY rate) - 1) / 2)
                 / count(rate) OVER () END AS tenths
      FROM careers) AS ranked
LEFT JOIN risk_overrides USING (code)
WHERE kept
