-- Weekly releases of the policies; one replaced a week before 2026 or earlier is removed.
WITH v AS (SELECT CAST(range AS INTEGER) AS version FROM range(1, (SELECT (max(batch_id) + 6) // 7 + 1 FROM policy_feed))),
r AS (SELECT version, max(loaded_at) AS published_at,
        count(DISTINCT policy_id) + max(CASE WHEN policy_id IS NULL THEN 1 ELSE 0 END) AS row_count
      FROM v JOIN policy_feed ON batch_id <= 7 * version GROUP BY version)
SELECT version, published_at, row_count,
  COALESCE(lead(published_at) OVER (ORDER BY version) > TIMESTAMP '2025-12-25 00:00:00', true) AS retained
FROM r
