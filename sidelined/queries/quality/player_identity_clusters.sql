-- uses: clean_injuries, roster
WITH RECURSIVE site_links AS (
    SELECT DISTINCT site_id, code
    FROM (SELECT DISTINCT site_id, first_name, second_name, cleaned.current_club AS team
          FROM clean_injuries AS cleaned JOIN raw_injuries USING (injury_id)
          WHERE site_id <> 'NA') AS site
    JOIN roster AS game USING (team)
    WHERE site.first_name = game.first_name AND site.second_name = game.second_name
       OR web_name = site.first_name OR web_name = site.second_name
), ids AS (
    SELECT DISTINCT id, code FROM gameweeks WHERE code IS NOT NULL
), links AS (
    SELECT one.code AS here, other.code AS there FROM site_links AS one JOIN site_links AS other USING (site_id)
    UNION SELECT one.code, other.code FROM ids AS one JOIN ids AS other USING (id)
), reached AS (
    SELECT code, code AS member FROM ids
    UNION SELECT code, there FROM reached JOIN links ON member = here
)
SELECT reached.code, min(member) AS cluster_code, count(DISTINCT member) AS codes,
       count(DISTINCT site_id) AS site_ids
FROM reached LEFT JOIN site_links ON member = site_links.code
GROUP BY reached.code
