-- One row per broken rule of each typed claim.
SELECT t.*, TIMESTAMP '2026-01-01 00:00:00' AS quarantined_at, r.reason AS quarantine_reason
FROM {{typed_claims}} AS t,
  LATERAL (SELECT unnest(list_filter([
    CASE WHEN t.claim_amount < 0 THEN 'negative_amount' END,
    CASE WHEN t.claim_date > DATE '2026-01-01' THEN 'future_date' END,
    CASE WHEN t.policy_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_policies p WHERE p.policy_id = t.policy_id)
         THEN 'orphan_policy' END], lambda x: x IS NOT NULL)) AS reason) AS r
