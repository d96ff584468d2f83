-- Claims with a NULL or blank id.
SELECT 'not_null_claim_id' AS check_name, f = 0 AS passed, n AS rows_checked, f AS rows_failed
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE claim_id IS NULL OR trim(claim_id) = '') AS f
      FROM raw_claims) AS c
