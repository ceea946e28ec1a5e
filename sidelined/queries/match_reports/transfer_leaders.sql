-- uses: current_gameweeks
SELECT round, if(net_transfers > 0, 'in', 'out') AS direction,
       row_number() OVER (PARTITION BY round, direction ORDER BY abs(net_transfers) DESC, id)::INT AS place,
       id AS player_id, net_transfers
FROM (SELECT round, id, (coalesce(sum(transfers_in), 0) - coalesce(sum(transfers_out), 0))::BIGINT AS net_transfers
      FROM current_gameweeks
      WHERE round IS NOT NULL
      GROUP BY round, id)
WHERE net_transfers <> 0
QUALIFY place <= 10
