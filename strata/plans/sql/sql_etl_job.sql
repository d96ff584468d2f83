-- Claims per trimmed, lower-cased status.
SELECT lower(trim(claim_status)) AS claim_status, COUNT(*) AS claim_count FROM raw_claims
GROUP BY lower(trim(claim_status))
