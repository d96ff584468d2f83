-- Distinct users per day.
SELECT * FROM {{dau}} AS d
