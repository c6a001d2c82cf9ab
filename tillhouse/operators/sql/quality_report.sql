SELECT * EXCLUDE (report_key) FROM ${file_validation}
