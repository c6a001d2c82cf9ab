SELECT event_id, object_key, event_time, run_id, (epoch_us(started_at) - epoch_us(event_time)) / 1e6 AS delay_seconds,
       run_id IS NULL AS missed
FROM ${arrival_trigger}
LEFT JOIN job_runs
       ON input_file = object_key AND attempt = 0 AND epoch_us(started_at) - epoch_us(event_time) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY event_id, object_key ORDER BY started_at, run_id) = 1
