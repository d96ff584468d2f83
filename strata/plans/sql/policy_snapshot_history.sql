-- Type-2 history of status and premium across the daily extracts.
SELECT * FROM {{snapshot}} AS s
