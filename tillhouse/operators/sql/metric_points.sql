-- The two metric points of each audit record.
SELECT job_name, triggered_at, 'FileSizeProcessed' AS metric, 'None' AS unit, file_size_mb AS value FROM load_audit
UNION ALL
SELECT job_name, triggered_at, 'RowsProcessed', 'Count', coalesce(total_rows, 0) FROM load_audit
