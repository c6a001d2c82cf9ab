WITH dispatches AS (SELECT * REPLACE (coalesce(total_rows, 0) AS total_rows) FROM load_audit),
tiers (units, size_mb, row_count) AS (VALUES (5, 10, 10000), (10, 100, 100000), (20, 500, 1000000)),
sized AS (
    SELECT *, (SELECT coalesce(max(units), 2) FROM tiers WHERE size_mb <= file_size_mb AND row_count <= total_rows) AS units
    FROM dispatches
)
SELECT job_name, date_trunc('month', make_timestamp(epoch_us(triggered_at)))::DATE AS dispatch_month,
       units AS capacity_units, count(*) AS dispatches, sum(file_size_mb) AS total_size_mb,
       sum(total_rows)::BIGINT AS total_rows, count(*) FILTER (total_rows = 0 AND file_size_mb >= 10) AS undersized
FROM sized
GROUP BY ALL
