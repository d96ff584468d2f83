-- The staged claims unchanged.
SELECT * FROM {{stg_claims}} AS c
