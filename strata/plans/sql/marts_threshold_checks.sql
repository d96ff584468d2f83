-- Post-checks on the claims fact.
SELECT 'no_null_ids' AS check_name, COUNT(*) FILTER (WHERE claim_id IS NULL) AS failures,
  CAST(0 AS BIGINT) AS max_allowed,
  CASE WHEN COUNT(*) FILTER (WHERE claim_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM {{int_claims_enriched}} AS e
UNION ALL
SELECT 'positive_amounts', COUNT(*) FILTER (WHERE claim_amount <= 0), 0,
  CASE WHEN COUNT(*) FILTER (WHERE claim_amount <= 0) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM {{int_claims_enriched}} AS e
