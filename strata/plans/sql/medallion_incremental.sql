-- Per-customer gold table after the last monthly run: that of all transactions.
SELECT * FROM {{gold_customer_transactions}} AS g
