-- Claim statuses outside the accepted list after trimming and lower-casing.
SELECT 'accepted_values_claim_status' AS check_name, f = 0 AS passed, n AS rows_checked, f AS rows_failed
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE lower(trim(claim_status)) NOT IN
        ('submitted', 'under_review', 'approved', 'denied', 'paid')) AS f FROM raw_claims) AS c
