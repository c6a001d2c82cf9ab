SELECT source_file, duplicate_orders, invalid_amounts, 'Data Quality Warning' AS subject,
       'Issues in ' || source_file || ':' || chr(10) || replace(issues, '; ', chr(10)) AS message
FROM ${file_verdicts}
WHERE validation_status = 'WARNING'
