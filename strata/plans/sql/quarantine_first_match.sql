-- Raw claims tagged with the first rule they break.
SELECT * FROM {{tagged_claims}} AS t
