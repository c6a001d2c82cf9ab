SELECT source_file, total_rows, validation_status, if(validation_status = 'PASSED', 'etl', 'quarantine') AS route
FROM ${file_verdicts}
