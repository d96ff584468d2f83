-- Typed raw claims.
SELECT * FROM {{typed_claims}} AS t
