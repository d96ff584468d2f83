SELECT * EXCLUDE (_rn) FROM (
  SELECT f.*, row_number() OVER (PARTITION BY policy_id, batch_id ORDER BY updated_at DESC, change_id ASC) AS _rn
  FROM policy_feed f WHERE policy_id IS NOT NULL) AS r WHERE _rn = 1
