-- Claims row count within [1, 100000000].
SELECT 'row_count' AS check_name, n BETWEEN 1 AND 100000000 AS passed, n AS rows_checked,
  CAST(0 AS BIGINT) AS rows_failed FROM (SELECT COUNT(*) AS n FROM raw_claims) AS c
