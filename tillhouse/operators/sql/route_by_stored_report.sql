SELECT raw_sales.*, validation_status, total_rows AS reported_rows,
       if(validation_status IN ('PASSED', 'UNKNOWN'), 'etl', 'quarantine') AS route
FROM raw_sales JOIN ${attach_quality_status} USING (source_file)
