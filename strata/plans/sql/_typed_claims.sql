SELECT
  claim_id, policy_id,
  CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(TRY_STRPTIME(claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
  CASE WHEN regexp_full_match(claim_amount, '-?[0-9]+([.][0-9]{0,2})?')
       THEN TRY_CAST(claim_amount AS DECIMAL(12,2)) END AS claim_amount,
  claim_type, claim_status, description,
  CASE WHEN regexp_full_match(filed_by, '[0-9]+') THEN TRY_CAST(filed_by AS BIGINT) END AS filed_by,
  CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(TRY_STRPTIME(created_at, '%Y-%m-%d') AS DATE) END AS created_at,
  CASE WHEN regexp_full_match(loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(loaded_at, '%Y-%m-%d %H:%M:%S') END AS loaded_at
FROM raw_claims
