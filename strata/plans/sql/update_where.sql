-- Negative amounts marked as reversed.
SELECT transaction_id, customer_id, amount, currency, payment_method, transaction_date,
  CASE WHEN amount < 0 THEN 'reversed' ELSE status END AS status, source_bank, transaction_type,
  _source_file, _ingested_at
FROM bank_transactions
