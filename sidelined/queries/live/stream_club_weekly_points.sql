-- uses: current_gameweeks
SELECT team, date_trunc('week', make_timestamp(epoch_us(kickoff_time)))::DATE AS week_start,
       count(*) AS player_rows, coalesce(sum(total_points), 0)::BIGINT AS total_points,
       coalesce(sum(goals_scored), 0)::BIGINT AS goals_scored, coalesce(sum(minutes), 0)::BIGINT AS minutes
FROM current_gameweeks
WHERE team IS NOT NULL AND kickoff_time IS NOT NULL
GROUP BY team, week_start
