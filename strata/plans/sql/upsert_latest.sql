-- Latest extract row per policy: newest update time, ties to the earlier batch and change.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY updated_at DESC, batch_id, change_id) AS _rn
  FROM policy_feed) x WHERE _rn = 1
