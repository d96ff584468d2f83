-- One row per transaction id: latest ingestion, ties to the smallest row.
SELECT * FROM {{latest_transactions}} AS d
