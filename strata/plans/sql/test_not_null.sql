-- Staged policies without a customer id.
SELECT policy_id, customer_id, status FROM {{stg_policies}} AS p WHERE customer_id IS NULL
