-- Claims per claim month and type: count, total and mean amount, high-value and denied claims.
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS claim_month, claim_type, COUNT(*) AS claims,
  CAST(COALESCE(SUM(claim_amount), 0) AS DECIMAL(22,2)) AS total_amount,
  CAST(SUM(claim_amount) AS DOUBLE) / NULLIF(COUNT(claim_amount), 0) AS avg_amount,
  COUNT(*) FILTER (WHERE claim_amount > 10000) AS high_value_claims,
  COUNT(*) FILTER (WHERE claim_status = 'denied') AS denied_claims
FROM {{stg_claims}} AS c
GROUP BY CAST(date_trunc('month', claim_date) AS DATE), claim_type
