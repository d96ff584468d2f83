-- Keys inserted, updated and deleted per version of the snapshot.
WITH s AS {{snapshot}},
stamps AS (SELECT batch_id, min(loaded_at) AS stamp FROM policy_feed GROUP BY batch_id),
ins AS (SELECT first_from AS at, COUNT(*) AS n FROM (SELECT policy_id, min(valid_from) AS first_from FROM s GROUP BY policy_id) GROUP BY first_from),
upd AS (SELECT valid_to AS at, COUNT(*) AS n FROM s WHERE valid_to IS NOT NULL GROUP BY valid_to)
SELECT CAST(batch_id AS INTEGER) AS version, stamp, COALESCE(ins.n, 0) AS inserted,
  COALESCE(upd.n, 0) AS updated, CAST(0 AS BIGINT) AS deleted
FROM stamps LEFT JOIN ins ON stamps.stamp = ins.at LEFT JOIN upd ON stamps.stamp = upd.at
