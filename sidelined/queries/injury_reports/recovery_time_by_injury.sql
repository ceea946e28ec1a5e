-- uses: injury_episodes
SELECT translate(regexp_replace(injury, '^ +| +$', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS injury_kind,
       count(*) AS episodes, avg(days) AS mean_days,
       list(days ORDER BY days)[ceil(count(*) / 2)::BIGINT] AS median_days,
       list(days ORDER BY days)[ceil(9 * count(*) / 10)::BIGINT] AS p90_days,
       max(days) AS max_days
FROM (SELECT injury, (date_until - date_from)::INT AS days FROM injury_episodes WHERE date_until >= date_from)
GROUP BY injury_kind
