-- Per-customer summary of basic silver.
SELECT customer_id, COUNT(*) AS total_transactions, SUM(amount_usd) AS total_amount_usd,
  AVG(amount_usd) AS avg_amount_usd,
  COUNT(*) FILTER (WHERE transaction_type = 'credit') AS credit_count,
  COUNT(*) FILTER (WHERE transaction_type = 'debit') AS debit_count
FROM {{silver_basic}} AS s GROUP BY customer_id
