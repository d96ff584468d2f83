SELECT policy_id, customer_id, lower(policy_type) AS policy_type, premium_amount, coverage_amount,
       start_date, end_date, lower(status) AS status, created_at, loaded_at
FROM raw_policies
