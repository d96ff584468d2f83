-- The stored policy dimension after adding a NULL risk score column.
SELECT d.*, CAST(NULL AS DOUBLE) AS risk_score FROM {{dim_policies}} AS d
