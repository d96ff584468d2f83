-- Rows loaded in the day before the run, per source, and whether to proceed.
WITH r AS (
  SELECT 'raw_customers' AS table_name, COUNT(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-12-31 00:00:00') AS recent_rows FROM raw_customers
  UNION ALL SELECT 'raw_policies', COUNT(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-12-31 00:00:00') FROM raw_policies
  UNION ALL SELECT 'raw_claims', COUNT(*) FILTER (WHERE loaded_at > TIMESTAMP '2025-12-31 00:00:00') FROM {{typed_claims}} AS t)
SELECT table_name, recent_rows, (SELECT bool_or(recent_rows > 0) FROM r) AS proceed FROM r
