SELECT claim_id, policy_id, claim_date, claim_amount, lower(claim_type) AS claim_type,
       lower(claim_status) AS claim_status, description, filed_by AS customer_id, created_at, loaded_at
FROM {{typed_claims}} AS t
