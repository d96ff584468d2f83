-- Staged claims without a negative amount (NULL amounts stay).
SELECT * FROM {{stg_claims}} AS c WHERE NOT coalesce(claim_amount < 0, false)
