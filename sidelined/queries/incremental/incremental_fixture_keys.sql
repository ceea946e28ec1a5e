SELECT fixture, row_number() OVER (ORDER BY first_batch, row_seq) AS fixture_id, first_batch
FROM (SELECT fixture, row_seq,
             CASE WHEN loaded_at < TIMESTAMPTZ '2022-10-01 00:00:00+00' THEN 1
                  WHEN loaded_at < TIMESTAMPTZ '2022-12-01 00:00:00+00' THEN 2 ELSE 3 END AS first_batch
      FROM gameweeks
      WHERE fixture IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY fixture ORDER BY first_batch, row_seq) = 1)
