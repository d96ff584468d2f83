-- Snapshot versions closed after the last stamp minus 168 hours, and open ones.
SELECT s.* FROM {{snapshot}} AS s,
  (SELECT min(loaded_at) - INTERVAL 168 HOUR AS cutoff FROM policy_feed
   WHERE batch_id = (SELECT max(batch_id) FROM policy_feed)) AS c
WHERE s.valid_to IS NULL OR s.valid_to > c.cutoff
