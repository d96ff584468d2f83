WITH claims AS (
  SELECT policy_id,
    CASE WHEN regexp_full_match(claim_amount, '-?[0-9]+([.][0-9]{0,2})?')
         THEN TRY_CAST(claim_amount AS DECIMAL(12,2)) END AS claim_amount
  FROM raw_claims
), per_policy AS (
  SELECT policy_id, COUNT(*) AS claim_count, SUM(claim_amount) AS total_claimed
  FROM claims GROUP BY policy_id
), joined AS (
  SELECT p.policy_id, p.customer_id, lower(p.policy_type) AS policy_type, p.premium_amount,
         p.coverage_amount, p.start_date, p.end_date, lower(p.status) AS status,
         COALESCE(c.claim_count, 0) AS claim_count,
         CAST(COALESCE(c.total_claimed, 0) AS DECIMAL(22,2)) AS total_claimed
  FROM raw_policies p LEFT JOIN per_policy c ON p.policy_id = c.policy_id
)
SELECT policy_id, customer_id, policy_type, premium_amount, coverage_amount, start_date,
       end_date, status, CAST(claim_count AS BIGINT) AS claim_count, total_claimed,
       CASE WHEN premium_amount > 0 THEN
         CAST(sign(CAST(total_claimed * 100 AS HUGEINT))
              * ((200 * abs(CAST(total_claimed * 100 AS HUGEINT)) + CAST(premium_amount * 100 AS HUGEINT))
                 // (2 * CAST(premium_amount * 100 AS HUGEINT))) AS DOUBLE) / 100
       ELSE 0.0 END AS loss_ratio
FROM joined
