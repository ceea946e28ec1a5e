-- uses: assign_player_codes, current_gameweeks
WITH played AS (
    FROM current_gameweeks WHERE minutes > 0 AND date IS NOT NULL AND code IN (SELECT code FROM assign_player_codes)
), charged AS (
    SELECT row_seq, count(*) AS onsets
    FROM (SELECT arg_max(row_seq, (date, row_seq)) AS row_seq
          FROM (SELECT DISTINCT code, date_from FROM assign_player_codes) JOIN played USING (code)
          WHERE date_from - date BETWEEN 0 AND 7
          GROUP BY code, date_from)
    GROUP BY row_seq
)
SELECT position, workload_from, count(*) AS appearances, count(DISTINCT code) AS players,
       sum(minutes)::BIGINT AS minutes, coalesce(sum(onsets), 0)::BIGINT AS injuries,
       60000 * coalesce(sum(onsets), 0) / sum(minutes) AS per_1000_hours
FROM (SELECT *, (SELECT coalesce(sum(earlier.minutes), 0) // 90 * 90 FROM played AS earlier
                 WHERE earlier.code = own.code AND own.date - earlier.date BETWEEN 1 AND 14)::BIGINT AS workload_from
      FROM played AS own)
LEFT JOIN charged USING (row_seq)
GROUP BY position, workload_from
