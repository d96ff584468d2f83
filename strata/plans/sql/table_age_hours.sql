-- Whole hours since the newest load, both ends truncated to the hour.
WITH m AS (
  SELECT 'raw_customers' AS table_name, max(loaded_at) AS m FROM raw_customers
  UNION ALL SELECT 'raw_policies', max(loaded_at) FROM raw_policies
  UNION ALL SELECT 'policy_feed', max(loaded_at) FROM policy_feed)
SELECT table_name,
  CAST(epoch(TIMESTAMP '2026-01-01 00:00:00' - date_trunc('hour', m)) // 3600 AS BIGINT) AS age_hours,
  COALESCE(epoch(TIMESTAMP '2026-01-01 00:00:00' - date_trunc('hour', m)) // 3600 <= 24, false) AS fresh
FROM m
