-- Per-customer gold table of validated silver.
SELECT customer_id, COUNT(*) AS total_transactions,
  CAST(ROUND(SUM(CAST(amount_usd AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_volume_usd,
  CAST(sign(CAST(SUM(CAST(amount_usd AS DECIMAL(28,10))) * 10000000000 AS HUGEINT))
    * ((2 * abs(CAST(SUM(CAST(amount_usd AS DECIMAL(28,10))) * 10000000000 AS HUGEINT)) + COUNT(amount_usd) * 100000000)
       // (2 * COUNT(amount_usd) * 100000000)) AS DOUBLE) / 100 AS avg_transaction_usd,
  min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
  COUNT(DISTINCT payment_method) AS payment_methods_used, COUNT(DISTINCT source_bank) AS banks_used
FROM {{silver_validated}} AS s GROUP BY customer_id
