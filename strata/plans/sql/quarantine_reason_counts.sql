-- Quarantined rows per reason.
SELECT quarantine_reason, COUNT(*) AS rejected FROM {{split_claims}} AS s
WHERE quarantine_reason IS NOT NULL GROUP BY quarantine_reason
