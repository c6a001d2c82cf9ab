WITH events AS (SELECT object_key, count(*) AS n FROM ${announced_keys} GROUP BY 1)
SELECT object_key, size_bytes, coalesce(n, 0) AS event_count, count(run_id) AS run_count,
       count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded_runs, max(started_at) AS last_started_at,
       CASE WHEN succeeded_runs > 1 THEN 'loaded_repeatedly' WHEN succeeded_runs = 1 THEN 'loaded'
            WHEN bool_or(run_state = 'RUNNING') THEN 'running' WHEN run_count > 0 THEN 'failed'
            WHEN event_count > 0 THEN 'never_started' ELSE 'never_announced' END AS outcome
FROM ${admitted_objects} LEFT JOIN events USING (object_key) LEFT JOIN job_runs ON input_file = object_key
GROUP BY 1, 2, 3
