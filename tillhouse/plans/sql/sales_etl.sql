SELECT * EXCLUDE (source_file)
FROM ${parquet_snapshot}
QUALIFY source_file = min(source_file) OVER (PARTITION BY order_id)
