-- Amounts in dollars at fixed rates.
SELECT transaction_id, currency, amount,
  CASE WHEN currency = 'BRL' THEN amount / 5.65 WHEN currency = 'EUR' THEN amount * 1.08 ELSE amount END AS amount_usd
FROM bank_transactions
