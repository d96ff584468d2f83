SELECT *,
  CASE WHEN claim_id IS NULL OR trim(claim_id) = '' THEN 'null_claim_id'
       WHEN policy_id IS NULL OR trim(policy_id) = '' THEN 'null_policy_id'
       WHEN claim_amount_num IS NULL OR claim_amount_num < 0 THEN 'invalid_amount'
       WHEN claim_date_parsed > DATE '2026-01-01' THEN 'future_date'
       WHEN claim_date IS NOT NULL AND claim_date_parsed IS NULL THEN 'invalid_date'
  END AS quarantine_reason
FROM (
  SELECT claim_id, policy_id, claim_date, claim_amount, claim_type, claim_status, description,
    filed_by, created_at, loaded_at,
    CASE WHEN regexp_full_match(claim_amount, ' *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *')
         THEN TRY_CAST(trim(claim_amount) AS DOUBLE) END AS claim_amount_num,
    CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(claim_date, '%Y-%m-%d') AS DATE) END AS claim_date_parsed
  FROM raw_claims) AS p
