-- Per load month: claims loaded and the days between claim date and load date.
WITH c AS (SELECT loaded_at, CAST(loaded_at AS DATE) - claim_date AS lag FROM {{stg_claims}} AS s)
SELECT CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS load_month, COUNT(*) AS claims,
  COUNT(lag) AS dated_claims,
  CAST(ROUND(CAST(CAST(AVG(lag) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_lag_days,
  MAX(lag) AS max_lag_days,
  COUNT(*) FILTER (WHERE lag > 365) AS late_claims,
  COUNT(*) FILTER (WHERE lag < 0) AS early_claims
FROM c GROUP BY CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE)
