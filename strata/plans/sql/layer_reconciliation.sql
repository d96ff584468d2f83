-- Bronze and validated silver counts.
SELECT b AS bronze_count, s AS silver_count, b - s AS records_filtered
FROM (SELECT COUNT(*) AS b FROM bank_transactions) AS x, (SELECT COUNT(*) AS s FROM {{silver_validated}} AS v) AS y
