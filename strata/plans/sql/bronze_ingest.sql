-- Raw claims stamped with ingestion metadata.
SELECT claim_id, policy_id, claim_date, claim_amount, claim_type, claim_status, description, filed_by,
  created_at, loaded_at, regexp_extract(_source_file, '[^/]*$', 0) AS _source_file,
  'claims_files' AS _source_system, DATE '2026-01-01' AS _ingestion_date,
  TIMESTAMP '2026-01-01 00:00:00' AS _ingestion_timestamp
FROM raw_claims
