-- Staged claim statuses outside the accepted list, compared exactly.
SELECT claim_status AS value_field, COUNT(*) AS n_records FROM {{stg_claims}} AS c
WHERE claim_status IS NOT NULL
  AND claim_status NOT IN ('submitted', 'under_review', 'approved', 'denied', 'paid')
GROUP BY claim_status
