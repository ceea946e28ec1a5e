-- uses: player_bios_risk, closed_injuries
SELECT code, injury_risk, count(injury_id) AS closed_rows,
       coalesce(sum(days_injured), 0)::BIGINT AS days_injured, max(date_until) AS last_until
FROM player_bios_risk
LEFT JOIN closed_injuries USING (code)
GROUP BY code, injury_risk
