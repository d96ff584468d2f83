-- Typed claims whose id was quarantined.
WITH t AS {{typed_claims}},
q AS (SELECT DISTINCT claim_id FROM t
      WHERE claim_id IS NOT NULL AND (claim_amount < 0 OR claim_date > DATE '2026-01-01'
        OR policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM raw_policies WHERE policy_id IS NOT NULL)))
SELECT * FROM t WHERE claim_id IN (SELECT claim_id FROM q)
