-- Claim files modified after the last completed claims job run.
SELECT path, size_bytes, modified_at FROM file_manifest,
  (SELECT max(event_time) AS m FROM run_events WHERE job_name = 'claims_job' AND status = 'completed') AS w
WHERE path LIKE '%.csv' AND (w.m IS NULL OR modified_at > w.m)
