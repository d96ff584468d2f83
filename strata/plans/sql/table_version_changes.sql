-- Policies added, or changed in status or premium, since the release of batch 42.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY updated_at DESC, batch_id, change_id) AS now_,
    CASE WHEN batch_id <= 42 THEN row_number() OVER (PARTITION BY policy_id, batch_id <= 42
      ORDER BY updated_at DESC, batch_id, change_id) END AS then_
  FROM policy_feed WHERE batch_id IS NOT NULL),
n AS (SELECT * FROM ranked WHERE now_ = 1), o AS (SELECT *, true AS known FROM ranked WHERE then_ = 1)
SELECT n.policy_id, CASE WHEN o.known IS NULL THEN 'added' ELSE 'changed' END AS change,
  o.status AS old_status, n.status AS new_status, o.premium_amount AS old_premium, n.premium_amount AS new_premium
FROM n LEFT JOIN o ON n.policy_id IS NOT DISTINCT FROM o.policy_id
WHERE o.known IS NULL OR n.status IS DISTINCT FROM o.status OR n.premium_amount IS DISTINCT FROM o.premium_amount
