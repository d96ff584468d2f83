SELECT customer_id,
       trim(first_name || ' ' || last_name) AS full_name,
       email, state_code, date_of_birth, created_at AS customer_since, loaded_at
FROM raw_customers
