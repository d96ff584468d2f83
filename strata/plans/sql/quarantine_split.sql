-- The quarantine: tagged rows, policy id first, stamped with the run time.
SELECT policy_id, claim_id, claim_date, claim_amount, claim_type, claim_status, description,
  filed_by, created_at, loaded_at, claim_amount_num, claim_date_parsed, quarantine_reason,
  TIMESTAMP '2026-01-01 00:00:00' AS quarantined_at
FROM {{split_claims}} AS s WHERE quarantine_reason IS NOT NULL
