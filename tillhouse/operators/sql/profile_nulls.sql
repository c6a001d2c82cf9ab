SELECT source_file, count(*) - count(COLUMNS(* EXCLUDE (source_file))) AS "null_\0" FROM raw_sales GROUP BY 1
