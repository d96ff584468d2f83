-- Runs whose last event is a failure.
WITH last AS (SELECT job_name, run_id, arg_max(status, (epoch_us(event_time), event_seq)) AS status,
    min(event_time) FILTER (WHERE status = 'running') AS start_time,
    arg_max(event_time, (epoch_us(event_time), event_seq)) FILTER (WHERE status IN ('completed', 'failed')) AS end_time,
    arg_max(error_message, (epoch_us(event_time), event_seq)) FILTER (WHERE status = 'failed') AS error_message
  FROM run_events GROUP BY job_name, run_id)
SELECT job_name, run_id, start_time, end_time, error_message FROM last WHERE status = 'failed'
