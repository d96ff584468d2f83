-- Claim amounts outside [0, 1000000] or NULL.
SELECT 'range_claim_amount' AS check_name, f = 0 AS passed, n AS rows_checked, f AS rows_failed
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE claim_amount IS NULL OR claim_amount < 0
        OR claim_amount > 1000000 OR isnan(claim_amount)) AS f FROM {{processed_claims}} AS p) AS c
