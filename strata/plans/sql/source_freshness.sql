-- Newest load time per source, its age in hours and the freshness status.
WITH m AS (
  SELECT 'raw_customers' AS table_name, max(loaded_at) AS max_loaded_at FROM raw_customers
  UNION ALL SELECT 'raw_policies', max(loaded_at) FROM raw_policies
  UNION ALL SELECT 'raw_claims', max(loaded_at) FROM {{typed_claims}} AS t)
SELECT table_name, max_loaded_at,
  epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max_loaded_at) / 3600000000.0 AS age_hours,
  CASE WHEN max_loaded_at IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max_loaded_at) / 3600000000.0 > 48 THEN 'error'
       WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max_loaded_at) / 3600000000.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM m
