WITH unsuccessful AS (
    SELECT *, NOT EXISTS (
        FROM job_runs later
        WHERE later.input_file = run.input_file AND later.run_state = 'SUCCEEDED' AND later.started_at > run.started_at
    ) AS unresolved
    FROM job_runs run WHERE run_state NOT IN ('SUCCEEDED', 'RUNNING')
)
SELECT run_state, string_split(error_message, chr(10))[1] AS cause, count(*) AS runs, count(DISTINCT input_file) AS files,
       count(DISTINCT input_file) FILTER (unresolved) AS unresolved_files,
       coalesce(sum(execution_seconds), 0)::BIGINT AS wasted_seconds, max(started_at) AS last_seen
FROM unsuccessful
GROUP BY 1, 2
