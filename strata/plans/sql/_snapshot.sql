WITH stamps AS (SELECT batch_id, min(loaded_at) AS stamp FROM policy_feed GROUP BY batch_id),
rows AS (SELECT b.*, s.stamp FROM {{batch_rows}} AS b JOIN stamps s USING (batch_id)),
flagged AS (
  SELECT *, lag(stamp) OVER w IS NULL
      OR status IS DISTINCT FROM lag(status) OVER w
      OR premium_amount IS DISTINCT FROM lag(premium_amount) OVER w AS opens
  FROM rows WINDOW w AS (PARTITION BY policy_id ORDER BY stamp))
SELECT policy_id, customer_id, policy_type, premium_amount, coverage_amount, start_date, end_date,
  status, loaded_at, stamp AS valid_from,
  lead(stamp) OVER (PARTITION BY policy_id ORDER BY stamp) AS valid_to
FROM flagged WHERE opens
