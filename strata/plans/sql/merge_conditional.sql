-- Staged policies merged with extract 1 where the premium differs; new policies inserted.
WITH t AS {{stg_policies}},
s AS (SELECT * FROM {{batch_rows}} AS b WHERE batch_id = 1)
SELECT COALESCE(t.policy_id, s.policy_id) AS policy_id,
  CASE WHEN t.policy_id IS NOT NULL THEN t.customer_id ELSE s.customer_id END AS customer_id,
  CASE WHEN t.policy_id IS NOT NULL THEN t.policy_type ELSE s.policy_type END AS policy_type,
  CASE WHEN t.policy_id IS NOT NULL AND s.policy_id IS NOT NULL AND t.premium_amount <> s.premium_amount
       THEN s.premium_amount WHEN t.policy_id IS NOT NULL THEN t.premium_amount ELSE s.premium_amount END AS premium_amount,
  CASE WHEN t.policy_id IS NOT NULL THEN t.coverage_amount ELSE s.coverage_amount END AS coverage_amount,
  CASE WHEN t.policy_id IS NOT NULL THEN t.start_date ELSE s.start_date END AS start_date,
  CASE WHEN t.policy_id IS NOT NULL THEN t.end_date ELSE s.end_date END AS end_date,
  CASE WHEN t.policy_id IS NOT NULL THEN t.status ELSE s.status END AS status,
  CASE WHEN t.policy_id IS NOT NULL THEN t.created_at END AS created_at,
  CASE WHEN t.policy_id IS NOT NULL AND s.policy_id IS NOT NULL AND t.premium_amount <> s.premium_amount
       THEN s.loaded_at WHEN t.policy_id IS NOT NULL THEN t.loaded_at ELSE s.loaded_at END AS loaded_at
FROM t FULL OUTER JOIN s ON t.policy_id = s.policy_id
