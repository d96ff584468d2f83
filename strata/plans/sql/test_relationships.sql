-- Staged claims whose non-NULL policy id has no staged policy.
SELECT policy_id AS from_field FROM {{stg_claims}} AS c
WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM raw_policies WHERE policy_id IS NOT NULL)
