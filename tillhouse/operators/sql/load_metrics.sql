SELECT job_name, metric, unit, count(*) AS points, sum(value) AS total_value, max(value) AS max_value
FROM ${metric_points}
GROUP BY ALL
