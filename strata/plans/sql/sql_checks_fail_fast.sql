-- Checks on the policy dimension up to the first failure.
WITH d AS {{dim_policies}},
c AS (SELECT 1 AS check_order, 'target_is_empty' AS check_name, CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS result FROM d
  UNION ALL SELECT 2, 'null_policy_id', COUNT(*) FILTER (WHERE policy_id IS NULL) FROM d
  UNION ALL SELECT 3, 'negative_loss_ratio', COUNT(*) FILTER (WHERE loss_ratio < 0) FROM d)
SELECT CAST(check_order AS INTEGER) AS check_order, check_name, CAST(result AS BIGINT) AS result, result = 0 AS passed FROM c
WHERE check_order <= COALESCE((SELECT min(check_order) FROM c WHERE result > 0), 3)
