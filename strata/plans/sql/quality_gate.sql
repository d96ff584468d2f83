-- Gate verdict from the run's quarantine rate and output rows.
SELECT rate AS quarantine_rate, n - q AS output_rows,
  CASE WHEN rate > 0.5 OR n - q = 0 THEN false ELSE true END AS passed,
  CASE WHEN rate > 0.5 THEN 'quarantine_rate' WHEN n - q = 0 THEN 'zero_output' END AS reason
FROM (SELECT COUNT(*) AS n, COUNT(quarantine_reason) AS q,
             CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(quarantine_reason) / COUNT(*) END AS rate
      FROM {{split_claims}} AS s) AS c
