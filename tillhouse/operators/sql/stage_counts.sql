WITH usable AS (SELECT order_id FROM ${typed_rows} WHERE order_id IS NOT NULL AND amount > 0),
stages (stage_number, stage, row_count) AS (
    SELECT 1, 'raw', count(*) FROM raw_sales
    UNION ALL SELECT 2, 'keyed', count(order_id) FROM raw_sales
    UNION ALL SELECT 3, 'positive_amount', count(*) FROM usable
    UNION ALL SELECT 4, 'deduplicated', count(DISTINCT order_id) FROM usable
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_number) - row_count, 0) AS dropped FROM stages
