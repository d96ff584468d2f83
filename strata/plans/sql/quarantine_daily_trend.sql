-- Rejected claims per landed day and reason, and their share of the day's rows.
WITH p AS (
  SELECT claim_id, policy_id, claim_date,
    CASE WHEN regexp_matches(_source_file, '(^|/)dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+$')
         THEN CAST(TRY_STRPTIME(regexp_extract(_source_file, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 2), '%Y-%m-%d') AS DATE)
    END AS file_date,
    CASE WHEN regexp_full_match(claim_amount, ' *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *')
         THEN TRY_CAST(trim(claim_amount) AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(claim_date, '%Y-%m-%d') AS DATE) END AS parsed
  FROM raw_claims),
t AS (
  SELECT file_date, COALESCE(
    CASE WHEN claim_id IS NULL OR trim(claim_id) = '' THEN 'null_claim_id'
         WHEN policy_id IS NULL OR trim(policy_id) = '' THEN 'null_policy_id'
         WHEN amount IS NULL OR amount < 0 THEN 'invalid_amount'
         WHEN parsed > DATE '2026-01-01' THEN 'future_date'
         WHEN claim_date IS NOT NULL AND parsed IS NULL THEN 'invalid_date' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM raw_policies r WHERE r.policy_id = p.policy_id) THEN 'orphan_policy' END
  ) AS reason FROM p),
counts AS (SELECT file_date, reason, COUNT(*) AS n FROM t GROUP BY file_date, reason),
days AS (SELECT file_date, SUM(n) AS day_rows FROM counts GROUP BY file_date)
SELECT c.file_date, c.reason AS quarantine_reason, c.n AS rejected, CAST(d.day_rows AS BIGINT) AS day_rows,
  CAST(ROUND(CAST(CAST(c.n / d.day_rows AS VARCHAR) AS DECIMAL(38,12)), 4) AS DOUBLE) AS rejected_share
FROM counts c JOIN days d ON c.file_date IS NOT DISTINCT FROM d.file_date
WHERE c.reason IS NOT NULL
