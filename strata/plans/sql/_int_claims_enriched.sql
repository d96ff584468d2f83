SELECT c.claim_id, c.claim_date, c.claim_amount, c.claim_type, c.claim_status, p.policy_id,
  p.policy_type, p.premium_amount, p.coverage_amount, p.status AS policy_status, u.customer_id,
  u.full_name AS customer_name, u.state_code,
  CASE WHEN p.coverage_amount <> 0 THEN
    CAST(sign(CAST(c.claim_amount * 100 AS HUGEINT))
      * ((20000 * abs(CAST(c.claim_amount * 100 AS HUGEINT)) + abs(CAST(p.coverage_amount * 100 AS HUGEINT)))
         // (2 * abs(CAST(p.coverage_amount * 100 AS HUGEINT))))
      * sign(CAST(p.coverage_amount * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS claim_coverage_ratio
FROM {{stg_claims}} AS c
LEFT JOIN {{stg_policies}} AS p ON c.policy_id = p.policy_id
LEFT JOIN {{stg_customers}} AS u ON c.customer_id = u.customer_id
