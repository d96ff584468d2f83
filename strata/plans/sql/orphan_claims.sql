-- Staged claims whose policy id matches no policy.
SELECT claim_id, policy_id, claim_amount, loaded_at FROM {{stg_claims}} AS c
WHERE policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM raw_policies WHERE policy_id IS NOT NULL)
