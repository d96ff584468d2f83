-- Staged claims loaded after the newest load time before 2025-07-01.
SELECT c.* FROM {{stg_claims}} AS c,
  (SELECT max(loaded_at) AS m FROM {{stg_claims}} AS t WHERE loaded_at < TIMESTAMP '2025-07-01 00:00:00') AS h
WHERE h.m IS NULL OR c.loaded_at > h.m
