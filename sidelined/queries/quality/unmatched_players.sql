-- uses: clean_injuries, name_matches
SELECT first_name, second_name, current_club AS team, count(*) AS row_count,
       coalesce(sum(games_missed), 0)::BIGINT AS games_missed,
       if(current_club IS NULL, 'no_club', 'no_name_match') AS reason
FROM clean_injuries ANTI JOIN name_matches USING (injury_id)
GROUP BY first_name, second_name, current_club
