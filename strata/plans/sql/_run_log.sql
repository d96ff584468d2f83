WITH e AS (SELECT * FROM run_events),
base AS (
  SELECT job_name, run_id,
    arg_max(status, (epoch_us(event_time), event_seq)) AS status,
    min(event_time) FILTER (WHERE status = 'running') AS start_time,
    arg_max(event_time, (epoch_us(event_time), event_seq)) FILTER (WHERE status IN ('completed', 'failed')) AS end_time,
    arg_max(quality_results, (epoch_us(event_time), event_seq)) FILTER (WHERE quality_results IS NOT NULL) AS q,
    arg_max(error_message, (epoch_us(event_time), event_seq)) FILTER (WHERE status = 'failed') AS error_message
  FROM e GROUP BY job_name, run_id),
m AS (
  SELECT job_name, run_id, list(struct_pack(name := name, value := value) ORDER BY name) AS metrics FROM (
    SELECT job_name, run_id, x.name AS name, arg_max(x.value, (epoch_us(event_time), event_seq)) AS value
    FROM (SELECT job_name, run_id, event_time, event_seq, unnest(metrics) AS x FROM e WHERE metrics IS NOT NULL)
    GROUP BY job_name, run_id, x.name) GROUP BY job_name, run_id)
SELECT b.job_name, b.run_id, b.status, b.start_time, b.end_time,
  epoch_us(b.end_time - b.start_time) / 1e6 AS duration_seconds,
  COALESCE(m.metrics, []) AS metrics,
  CASE WHEN b.q IS NOT NULL THEN list_bool_and(list_transform(b.q, lambda x: COALESCE(x.passed, false))) END AS quality_passed,
  b.error_message
FROM base b LEFT JOIN m ON b.job_name = m.job_name AND b.run_id = m.run_id
