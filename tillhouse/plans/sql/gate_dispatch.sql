SELECT event_id, object_key AS input_file,
       if(validation_status NOT IN ('PASSED', 'UNKNOWN'), 'data-quality-check', 'etl-sales-data') AS job_name,
       concat_ws('-', 'dispatch', event_id, sha1(object_key)) AS run_id,
       coalesce(file_size_mb, 0) AS file_size_mb, coalesce(total_rows, 0) AS total_rows,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS triggered_at, coalesce(validation_status, 'UNKNOWN') AS validation_status
FROM ${announced_keys}
LEFT JOIN ${object_sizes} USING (object_key)
LEFT JOIN ${quality_report_scan}
       ON report_key = replace(replace(object_key, 'raw/', 'metadata/'), '.csv', '_metadata.json')
