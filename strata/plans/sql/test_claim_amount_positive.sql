-- Staged claims with an amount of zero or less.
SELECT claim_id, policy_id, claim_amount FROM {{stg_claims}} AS c WHERE claim_amount <= 0
