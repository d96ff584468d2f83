-- Staged claims meeting every expectation.
SELECT * FROM {{stg_claims}} AS c
WHERE coalesce(claim_amount > 0, false) AND policy_id IS NOT NULL AND claim_date IS NOT NULL
