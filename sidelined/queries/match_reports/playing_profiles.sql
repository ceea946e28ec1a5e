-- uses: current_gameweeks
-- Each regular player's minutes, and their four features per 90 minutes.
SELECT id AS player_id, sum(minutes)::BIGINT AS minutes,
       [90 * sum(if(isfinite(influence), influence, 0)) / sum(minutes),
        90 * sum(if(isfinite(creativity), creativity, 0)) / sum(minutes),
        90 * sum(if(isfinite(threat), threat, 0)) / sum(minutes),
        90 * sum(coalesce(saves, 0)) / sum(minutes)] AS features
FROM current_gameweeks
GROUP BY id
HAVING sum(minutes) >= 450
