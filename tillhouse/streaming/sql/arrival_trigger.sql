WITH records AS (
    SELECT event_id, event_time, unnest(document -> '$.Records[*]') AS record,
           unnest(range(len(document -> '$.Records[*]')))::INTEGER AS record_index
    FROM ${readable_events}
)
SELECT event_id, record_index, event_time, record ->> '$.s3.object.key' AS object_key,
       (record ->> '$.s3.object.size')::BIGINT AS size_bytes,
       's3://' || (record ->> '$.s3.bucket.name') || '/' || object_key AS input_path,
       's3://' || (record ->> '$.s3.bucket.name') || '/processed/' AS output_path,
       'etl-sales-data' AS job_name, 'sales_fact' AS target_table
FROM records
WHERE regexp_full_match(object_key, '(?s)raw/.*\.(csv|json|parquet)')
