-- uses: clean_injuries, roster
-- Every cleaned row with every roster row that some pass accepts, and the first pass that does.
SELECT injury_id, code,
       CASE WHEN site.first_name IS NOT DISTINCT FROM game.first_name
                 AND site.second_name IS NOT DISTINCT FROM game.second_name THEN 1
            WHEN site.second_name IS NOT DISTINCT FROM web_name THEN 2
            WHEN site.first_name IS NOT DISTINCT FROM web_name THEN 3 END AS match_pass
FROM clean_injuries AS site
JOIN roster AS game ON current_club IS NOT DISTINCT FROM team
WHERE match_pass IS NOT NULL
