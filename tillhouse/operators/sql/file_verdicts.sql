-- Each file's counts and the verdict that follows from them.
SELECT source_file, total_rows, duplicate_orders, invalid_amounts,
       if(duplicate_orders > 0 OR invalid_amounts > 0, 'WARNING', 'PASSED') AS validation_status,
       concat_ws('; ', 'Found ' || nullif(duplicate_orders, 0) || ' duplicate orders',
                       'Found ' || nullif(invalid_amounts, 0) || ' invalid amounts') AS issues
FROM ${profile_row_count}
JOIN ${profile_duplicates} USING (source_file)
JOIN ${profile_invalid_amounts} USING (source_file)
