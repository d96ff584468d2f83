-- Basic silver transactions beside their customer's totals.
WITH s AS {{silver_basic}},
g AS (SELECT customer_id, COUNT(*) AS total_transactions, SUM(amount_usd) AS total_amount_usd
      FROM s GROUP BY customer_id)
SELECT s.transaction_id, s.customer_id, s.amount_usd, s.status, g.total_transactions, g.total_amount_usd
FROM s JOIN g ON s.customer_id = g.customer_id
