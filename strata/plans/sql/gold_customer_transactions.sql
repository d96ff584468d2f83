-- Per-customer gold table of validated silver.
SELECT * FROM {{gold_customer_transactions}} AS g
