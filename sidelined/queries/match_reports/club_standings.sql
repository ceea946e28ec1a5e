-- uses: match_results
SELECT *, rank() OVER (ORDER BY points DESC, goals_for - goals_against DESC) AS place
FROM (SELECT club, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
             count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
             sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points
      FROM match_results
      GROUP BY club)
