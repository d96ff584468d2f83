-- Silver of early rows upserted with the silver of rows ingested from 2025-07-01.
WITH early AS (SELECT * FROM bank_transactions WHERE _ingested_at < TIMESTAMP '2025-07-01 00:00:00'),
late AS (SELECT * FROM bank_transactions WHERE _ingested_at >= TIMESTAMP '2025-07-01 00:00:00'),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC,
    transaction_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, amount ASC NULLS FIRST, currency ASC NULLS FIRST,
    payment_method ASC NULLS FIRST, transaction_date ASC NULLS FIRST, status ASC NULLS FIRST,
    source_bank ASC NULLS FIRST, transaction_type ASC NULLS FIRST, _source_file ASC NULLS FIRST) AS rn FROM early) x WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingested_at DESC,
    transaction_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, amount ASC NULLS FIRST, currency ASC NULLS FIRST,
    payment_method ASC NULLS FIRST, transaction_date ASC NULLS FIRST, status ASC NULLS FIRST,
    source_bank ASC NULLS FIRST, transaction_type ASC NULLS FIRST, _source_file ASC NULLS FIRST) AS rn FROM late) x WHERE rn = 1),
both_sides AS (
  SELECT * FROM t WHERE transaction_id NOT IN (SELECT transaction_id FROM s WHERE amount > 0 AND status <> 'failed')
     AND amount > 0 AND status <> 'failed'
  UNION ALL SELECT * FROM s WHERE amount > 0 AND status <> 'failed')
SELECT transaction_id, customer_id, amount, currency, payment_method,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
  status, source_bank, transaction_type, _source_file, _ingested_at,
  CASE WHEN currency = 'BRL' THEN CAST(ROUND(CAST(CAST(amount / 5.65 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)
       WHEN currency = 'EUR' THEN CAST(ROUND(CAST(CAST(amount * 1.08 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)
       ELSE amount END AS amount_usd,
  TIMESTAMP '2026-01-01 00:00:00' AS _processed_timestamp
FROM both_sides
