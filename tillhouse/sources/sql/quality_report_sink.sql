SELECT file_name, report_key, validation_status, total_rows FROM ${file_validation}
