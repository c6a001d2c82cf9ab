SELECT source_file AS file_name,
       replace(replace(source_file, 'raw/', 'metadata/'), '.csv', '_metadata.json') AS report_key,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS processed_at, validation_status, issues, total_rows,
       duplicate_orders, invalid_amounts, min_order_date, max_order_date, nulls.* EXCLUDE (source_file)
FROM ${file_verdicts}
JOIN ${profile_date_range} USING (source_file)
JOIN ${profile_nulls} AS nulls USING (source_file)
