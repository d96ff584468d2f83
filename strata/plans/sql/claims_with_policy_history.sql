-- Claims beside the policy version in force at the start of the claim date.
SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_amount, s.status AS policy_status,
  s.premium_amount, s.valid_from
FROM {{stg_claims}} AS c LEFT JOIN {{snapshot}} AS s
  ON s.policy_id = c.policy_id AND s.valid_from <= CAST(c.claim_date AS TIMESTAMP)
  AND (s.valid_to IS NULL OR s.valid_to > CAST(c.claim_date AS TIMESTAMP))
