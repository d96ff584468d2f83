-- Distinct claim policy ids, NULL included, missing from the policies.
SELECT 'ref_integrity_policy_id' AS check_name, f = 0 AS passed, n AS rows_checked, f AS rows_failed
FROM (SELECT COUNT(*) AS n,
        COUNT(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT policy_id FROM raw_policies WHERE policy_id IS NOT NULL)) AS f
      FROM (SELECT DISTINCT policy_id AS v FROM raw_claims) AS d) AS c
