-- Newest claim date and its age against the run date.
SELECT 'freshness_claim_date' AS check_name,
  COALESCE(DATE '2026-01-01' - newest <= 7, false) AS passed, newest,
  CAST(DATE '2026-01-01' - newest AS INTEGER) AS age_days,
  CAST(0 AS BIGINT) AS rows_checked, CAST(0 AS BIGINT) AS rows_failed
FROM (SELECT max(claim_date) AS newest FROM {{processed_claims}} AS p) AS c
