SELECT source_file, coalesce(validation_status, 'UNKNOWN') AS validation_status, coalesce(total_rows, 0) AS total_rows
FROM (SELECT DISTINCT source_file FROM raw_sales)
LEFT JOIN ${quality_report_scan}
       ON report_key = replace(replace(source_file, 'raw/', 'metadata/'), '.csv', '_metadata.json')
