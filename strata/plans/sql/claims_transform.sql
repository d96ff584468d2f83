-- Every raw claim typed, with month, year and the high-value flag.
SELECT * FROM {{processed_claims}} AS p
