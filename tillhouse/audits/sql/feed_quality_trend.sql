WITH files AS (
    SELECT source_file, make_timestamp(epoch_us(modified_at))::DATE AS upload_day,
           count(*) FILTER (order_day IS NULL) AS undated,
           count(*) FILTER (make_timestamp(epoch_us(modified_at))::DATE - order_day > 7) AS late
    FROM ${typed_rows} LEFT JOIN store_objects ON object_key = source_file GROUP BY 1, 2
)
SELECT string_split(source_file, '/')[3] AS feed, date_trunc('month', upload_day)::DATE AS upload_month,
       count(*) AS files, count(*) FILTER (validation_status = 'WARNING') AS warning_files,
       count(*) FILTER (validation_status = 'PASSED') / count(*) AS pass_rate, sum(total_rows)::BIGINT AS total_rows,
       sum(duplicate_orders)::BIGINT AS duplicate_orders, sum(invalid_amounts)::BIGINT AS invalid_amounts,
       sum(undated)::BIGINT AS undated_rows, sum(late)::BIGINT AS late_rows
FROM files JOIN ${file_verdicts} USING (source_file)
GROUP BY 1, 2
