-- Validated silver transactions.
SELECT * FROM {{silver_validated}} AS s
