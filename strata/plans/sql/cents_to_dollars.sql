-- Amounts taken as cents, in dollars; rounded half away from zero in whole numbers.
SELECT claim_id, claim_amount AS amount_cents,
  CAST(sign(claim_amount) * ((CAST(abs(claim_amount) * 100 AS BIGINT) + 50) // 100) AS DOUBLE) / 100 AS amount_dollars
FROM {{stg_claims}} AS c
