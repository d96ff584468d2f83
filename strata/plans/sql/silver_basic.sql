-- Basic silver transactions.
SELECT * FROM {{silver_basic}} AS s
