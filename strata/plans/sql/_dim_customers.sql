-- Customer dimension; both sides aggregated separately.
WITH pol AS (
  SELECT customer_id, COUNT(*) AS tp, COUNT(*) FILTER (WHERE status = 'active') AS ap,
         SUM(premium_amount) AS prem
  FROM {{stg_policies}} AS p GROUP BY customer_id
), clm AS (
  SELECT customer_id, COUNT(*) AS tc, SUM(claim_amount) AS amt,
         CAST(SUM(claim_amount) AS DOUBLE) / NULLIF(COUNT(claim_amount), 0) AS avg_amt
  FROM {{stg_claims}} AS c GROUP BY customer_id
)
SELECT u.customer_id, u.full_name, u.email, u.state_code, u.customer_since,
  CAST(COALESCE(tp, 0) AS BIGINT) AS total_policies, CAST(COALESCE(ap, 0) AS BIGINT) AS active_policies,
  CAST(COALESCE(prem, 0) AS DECIMAL(22,2)) AS total_premium,
  CAST(COALESCE(tc, 0) AS BIGINT) AS total_claims,
  CAST(COALESCE(amt, 0) AS DECIMAL(22,2)) AS total_claim_amount,
  COALESCE(avg_amt, 0.0) AS avg_claim_amount
FROM {{stg_customers}} AS u LEFT JOIN pol ON u.customer_id = pol.customer_id
LEFT JOIN clm ON u.customer_id = clm.customer_id
