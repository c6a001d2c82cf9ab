SELECT source_file, validation_status, issues FROM ${file_verdicts}
