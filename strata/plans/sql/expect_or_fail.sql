-- Staged claims, published only when no claim id is NULL (else nothing is published).
WITH c AS {{stg_claims}}
SELECT * FROM c WHERE (SELECT COUNT(*) FROM c WHERE claim_id IS NULL) = 0
