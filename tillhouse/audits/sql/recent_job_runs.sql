SELECT run_id, input_file, run_state, started_at, execution_seconds, error_message
FROM job_runs
QUALIFY row_number() OVER (ORDER BY started_at DESC, run_id) <= 10
ORDER BY started_at DESC, run_id
