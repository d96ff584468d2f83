-- The raw claims unchanged.
SELECT * FROM raw_claims
