-- The claims fact with calendar month and year.
SELECT claim_id, claim_date, claim_amount, claim_type, claim_status, policy_id, policy_type,
  customer_id, customer_name, state_code, claim_coverage_ratio,
  CAST(date_trunc('month', claim_date) AS DATE) AS claim_month,
  CAST(year(claim_date) AS INTEGER) AS claim_year
FROM {{int_claims_enriched}} AS e
