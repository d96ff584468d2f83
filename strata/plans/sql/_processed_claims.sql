SELECT claim_id, policy_id, claim_date_parsed AS claim_date, claim_amount_num AS claim_amount,
  lower(trim(claim_type)) AS claim_type, lower(trim(claim_status)) AS claim_status, description,
  filed_by, CAST(date_trunc('month', claim_date_parsed) AS DATE) AS claim_month,
  CAST(year(claim_date_parsed) AS INTEGER) AS claim_year,
  claim_amount_num > 10000 AS is_high_value, created_at, loaded_at,
  TIMESTAMP '2026-01-01 00:00:00' AS processed_at
FROM {{tagged_claims}} AS t
