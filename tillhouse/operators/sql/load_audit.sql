SELECT source_file AS input_file, if(route = 'etl', 'etl-sales-data', 'data-quality-check') AS job_name,
       '20260101_000000-' || sha1(source_file) AS run_id, coalesce(file_size_mb, 0) AS file_size_mb, total_rows,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS triggered_at, validation_status
FROM ${route_by_quality} LEFT JOIN ${object_sizes} ON object_key = source_file
