-- Claims table after merging every landed day's passing files in day order: status,
-- amount and load time from a claim's last day, the other columns from its first day.
WITH files AS (
  SELECT path, CAST(regexp_extract(path, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 2) AS DATE) AS file_date
  FROM file_manifest
  WHERE path LIKE '%.csv' AND regexp_matches(path, '(^|/)dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+$')
    AND size_bytes / 1048576.0 >= 0.001),
rows AS (
  SELECT r.claim_id, r.policy_id, r.claim_date, r.claim_amount, r.claim_type, r.claim_status,
         r.description, r.filed_by, r.created_at, r.loaded_at, f.file_date
  FROM raw_claims r JOIN files f ON r._source_file = f.path
  WHERE r.claim_id IS NOT NULL AND trim(r.claim_id) <> ''),
batch AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id, file_date ORDER BY loaded_at DESC,
      claim_id ASC NULLS FIRST, policy_id ASC NULLS FIRST, claim_date ASC NULLS FIRST,
      claim_amount ASC NULLS FIRST, claim_type ASC NULLS FIRST, claim_status ASC NULLS FIRST,
      description ASC NULLS FIRST, filed_by ASC NULLS FIRST, created_at ASC NULLS FIRST,
      loaded_at ASC NULLS FIRST) AS _rn
    FROM rows) AS x WHERE _rn = 1),
last_day AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY file_date DESC) AS r FROM batch) AS x WHERE r = 1),
first_day AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY file_date ASC) AS r FROM batch) AS x WHERE r = 1)
SELECT f.claim_id, f.policy_id, f.claim_date, l.claim_amount, f.claim_type, l.claim_status,
  f.description, f.filed_by, f.created_at, l.loaded_at
FROM first_day f JOIN last_day l ON f.claim_id = l.claim_id
