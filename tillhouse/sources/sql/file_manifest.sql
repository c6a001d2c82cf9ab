SELECT object_key AS source_file, regexp_extract(object_key, '[a-z]+$') AS format, octet_length(content) AS size_bytes,
       round_even((octet_length(content) * 100)::DOUBLE / 1048576, 0) / 100 AS file_size_mb
FROM landing_files
WHERE regexp_full_match(object_key, '(?s)raw/.*\.(csv|json|parquet)')
