-- The snapshot as it stood at the stamp of batch 45.
SELECT policy_id, customer_id, policy_type, premium_amount, coverage_amount, start_date, end_date,
  status, loaded_at, valid_from
FROM {{snapshot}} AS s, (SELECT min(loaded_at) AS t FROM policy_feed WHERE batch_id = 45) AS v
WHERE valid_from <= v.t AND (valid_to IS NULL OR valid_to > v.t)
