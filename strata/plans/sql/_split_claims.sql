SELECT t.claim_id, t.policy_id, t.claim_date, t.claim_amount, t.claim_type, t.claim_status,
  t.description, t.filed_by, t.created_at, t.loaded_at, t.claim_amount_num, t.claim_date_parsed,
  COALESCE(t.quarantine_reason,
           CASE WHEN NOT EXISTS (SELECT 1 FROM raw_policies p WHERE p.policy_id = t.policy_id)
                THEN 'orphan_policy' END) AS quarantine_reason
FROM {{tagged_claims}} AS t
