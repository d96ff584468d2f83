-- Post-checks on the claims fact built from the claims left after removing every
-- claim id the warehouse quarantine caught.
WITH t AS {{typed_claims}},
q AS (SELECT DISTINCT claim_id FROM t
      WHERE claim_id IS NOT NULL AND (claim_amount < 0 OR claim_date > DATE '2026-01-01'
        OR policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM raw_policies WHERE policy_id IS NOT NULL))),
kept AS (SELECT * FROM t WHERE claim_id IS NULL OR claim_id NOT IN (SELECT claim_id FROM q))
SELECT 'no_null_ids' AS check_name, COUNT(*) FILTER (WHERE claim_id IS NULL) AS failures,
  CAST(0 AS BIGINT) AS max_allowed,
  CASE WHEN COUNT(*) FILTER (WHERE claim_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM kept
UNION ALL
SELECT 'positive_amounts', COUNT(*) FILTER (WHERE claim_amount <= 0), 0,
  CASE WHEN COUNT(*) FILTER (WHERE claim_amount <= 0) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM kept
