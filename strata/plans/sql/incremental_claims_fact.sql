-- The incremental claims fact after every daily run: the latest staged row per claim id
-- (ties to the smallest row), every row without an id, joined to policy and filer.
WITH s AS (SELECT * FROM {{stg_claims}} AS c WHERE loaded_at IS NOT NULL),
keyed AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC,
      claim_id ASC NULLS FIRST, policy_id ASC NULLS FIRST, claim_date ASC NULLS FIRST,
      claim_amount ASC NULLS FIRST, claim_type ASC NULLS FIRST, claim_status ASC NULLS FIRST,
      description ASC NULLS FIRST, customer_id ASC NULLS FIRST, created_at ASC NULLS FIRST,
      loaded_at ASC NULLS FIRST) AS _rn
    FROM s WHERE claim_id IS NOT NULL) AS x WHERE _rn = 1
  UNION ALL SELECT * FROM s WHERE claim_id IS NULL)
SELECT c.claim_id, c.claim_date, c.claim_amount, c.claim_type, c.claim_status, c.policy_id,
  p.policy_type, p.premium_amount, c.customer_id, u.full_name AS customer_name, u.state_code,
  c.loaded_at, CAST(date_trunc('month', c.claim_date) AS DATE) AS claim_month
FROM keyed c
LEFT JOIN {{stg_policies}} AS p ON c.policy_id = p.policy_id
LEFT JOIN {{stg_customers}} AS u ON c.customer_id = u.customer_id
