-- Staged policies after every extract: status, premium and load time from a key's last
-- extract; new policies take their other columns from their first extract.
WITH t AS {{stg_policies}},
b AS {{batch_rows}},
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY batch_id DESC) AS r FROM b) x WHERE r = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY batch_id ASC) AS r FROM b) x WHERE r = 1)
SELECT COALESCE(t.policy_id, l.policy_id) AS policy_id,
  CASE WHEN t.policy_id IS NOT NULL THEN t.customer_id ELSE f.customer_id END AS customer_id,
  CASE WHEN t.policy_id IS NOT NULL THEN t.policy_type ELSE f.policy_type END AS policy_type,
  CASE WHEN l.policy_id IS NOT NULL THEN l.premium_amount ELSE t.premium_amount END AS premium_amount,
  CASE WHEN t.policy_id IS NOT NULL THEN t.coverage_amount ELSE f.coverage_amount END AS coverage_amount,
  CASE WHEN t.policy_id IS NOT NULL THEN t.start_date ELSE f.start_date END AS start_date,
  CASE WHEN t.policy_id IS NOT NULL THEN t.end_date ELSE f.end_date END AS end_date,
  CASE WHEN l.policy_id IS NOT NULL THEN l.status ELSE t.status END AS status,
  CASE WHEN t.policy_id IS NOT NULL THEN t.created_at END AS created_at,
  CASE WHEN l.policy_id IS NOT NULL THEN l.loaded_at ELSE t.loaded_at END AS loaded_at
FROM t FULL OUTER JOIN last l ON t.policy_id = l.policy_id
LEFT JOIN first f ON l.policy_id = f.policy_id
