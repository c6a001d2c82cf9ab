WITH files AS (
    SELECT source_file AS object_key FROM raw_sales UNION SELECT object_key FROM ${admitted_objects}
), verdicts AS (
    SELECT * FROM (
        SELECT report_key, 'new' AS report_origin, file_name, validation_status, total_rows FROM ${file_validation}
        UNION ALL
        SELECT report_key, 'earlier', NULL, validation_status, total_rows FROM ${quality_report_scan}
    )
    QUALIFY row_number() OVER (PARTITION BY report_key ORDER BY file_name DESC NULLS LAST) = 1
)
SELECT object_key AS input_file, coalesce(report_origin, 'none') AS report_origin,
       coalesce(validation_status, 'UNKNOWN') AS validation_status, coalesce(total_rows, 0) AS total_rows,
       if(validation_status NOT IN ('PASSED', 'UNKNOWN'), 'data-quality-check', 'etl-sales-data') AS job_name,
       coalesce(file_size_mb, 0) AS file_size_mb,
       concat_ws('-', 'dispatch', if(report_origin = 'new', 'validation', NULL),
                 if(report_origin = 'earlier', 'import', NULL), sha1(object_key)) AS run_id,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS triggered_at
FROM files
LEFT JOIN ${object_sizes} USING (object_key)
LEFT JOIN verdicts ON report_key = replace(replace(object_key, 'raw/', 'metadata/'), '.csv', '_metadata.json')
