-- Daily volume per payment method of validated silver.
SELECT transaction_date, payment_method, COUNT(*) AS num_transactions,
  CAST(ROUND(SUM(CAST(amount_usd AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_volume_usd,
  CAST(sign(CAST(SUM(CAST(amount_usd AS DECIMAL(28,10))) * 10000000000 AS HUGEINT))
    * ((2 * abs(CAST(SUM(CAST(amount_usd AS DECIMAL(28,10))) * 10000000000 AS HUGEINT)) + COUNT(amount_usd) * 100000000)
       // (2 * COUNT(amount_usd) * 100000000)) AS DOUBLE) / 100 AS avg_amount_usd
FROM {{silver_validated}} AS s GROUP BY transaction_date, payment_method
ORDER BY transaction_date ASC NULLS FIRST, payment_method ASC NULLS FIRST
