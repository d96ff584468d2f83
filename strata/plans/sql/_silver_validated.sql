SELECT transaction_id, customer_id, amount, currency, payment_method,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
  status, source_bank, transaction_type, _source_file, _ingested_at,
  CASE WHEN currency = 'BRL' THEN CAST(ROUND(CAST(CAST(amount / 5.65 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)
       WHEN currency = 'EUR' THEN CAST(ROUND(CAST(CAST(amount * 1.08 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)
       ELSE amount END AS amount_usd,
  TIMESTAMP '2026-01-01 00:00:00' AS _processed_timestamp
FROM {{latest_transactions}} AS d
WHERE amount IS NOT NULL AND amount > 0 AND status IS NOT NULL AND status <> 'failed'
