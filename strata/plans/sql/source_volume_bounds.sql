-- Row counts of the raw sources against their bounds.
SELECT 'raw_customers' AS table_name, COUNT(*) AS row_count, CAST(5 AS BIGINT) AS min_rows,
  CAST(10000000 AS BIGINT) AS max_rows, COUNT(*) BETWEEN 5 AND 10000000 AS passed FROM raw_customers
UNION ALL SELECT 'raw_policies', COUNT(*), 5, 50000000, COUNT(*) BETWEEN 5 AND 50000000 FROM raw_policies
UNION ALL SELECT 'raw_claims', COUNT(*), 5, 100000000, COUNT(*) BETWEEN 5 AND 100000000 FROM raw_claims
