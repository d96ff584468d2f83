-- Input, clean, quarantined and output counts and the quarantine rate.
SELECT n AS input_count, n - q AS clean_count, q AS quarantine_count, n - q AS output_count,
  CASE WHEN n = 0 THEN 0.0 ELSE q / n END AS quarantine_rate
FROM (SELECT COUNT(*) AS n, COUNT(quarantine_reason) AS q FROM {{split_claims}} AS s) AS c
