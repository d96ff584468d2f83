-- Non-NULL staged claim ids on more than one row.
SELECT claim_id AS unique_field, COUNT(*) AS n_records FROM {{stg_claims}} AS c
WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) > 1
