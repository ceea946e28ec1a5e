-- uses: current_gameweeks
SELECT id AS player_id, row_number() OVER spells::INT AS spell_no, team, valid_from,
       lead(valid_from) OVER spells AS valid_to, fixtures
FROM (SELECT id, team, min(place) AS first_place, min(kickoff_time) AS valid_from, count(*) AS fixtures
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY kickoff_time, row_seq) AS place,
                   row_number() OVER (PARTITION BY id, team ORDER BY kickoff_time, row_seq) AS place_at_team
            FROM current_gameweeks
            WHERE team IS NOT NULL AND kickoff_time IS NOT NULL)
      GROUP BY id, team, place - place_at_team)
WINDOW spells AS (PARTITION BY id ORDER BY first_place)
