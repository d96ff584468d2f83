-- Surplus rows of repeated claim ids, NULL counting as one value.
SELECT 'unique_claim_id' AS check_name, n - d = 0 AS passed, n AS rows_checked, n - d AS rows_failed
FROM (SELECT COUNT(*) AS n, COUNT(DISTINCT coalesce(claim_id, chr(0) || 'null')) AS d FROM raw_claims) AS c
