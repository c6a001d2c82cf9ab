SELECT source_file, count(*) AS total_rows FROM raw_sales GROUP BY 1
