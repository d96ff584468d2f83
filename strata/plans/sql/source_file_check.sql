-- Every day of 2024 and 2025 with its landed claim files.
WITH f AS (
  SELECT CAST(regexp_extract(path, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 2) AS DATE) AS file_date, size_bytes
  FROM file_manifest WHERE path LIKE '%.csv' AND regexp_matches(path, '(^|/)dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+$')),
agg AS (SELECT file_date, COUNT(*) AS file_count, max(size_bytes) AS largest_bytes,
               bool_or(size_bytes / 1048576.0 >= 0.001) AS usable FROM f GROUP BY file_date),
days AS (SELECT CAST(d AS DATE) AS file_date FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT days.file_date, COALESCE(file_count, 0) AS file_count, largest_bytes,
  CASE WHEN COALESCE(file_count, 0) = 0 THEN 'missing' WHEN NOT usable THEN 'too_small' ELSE 'ok' END AS status
FROM days LEFT JOIN agg ON days.file_date = agg.file_date
