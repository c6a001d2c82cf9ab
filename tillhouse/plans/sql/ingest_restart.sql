WITH routed AS (SELECT * FROM raw_sales JOIN ${route_by_quality} USING (source_file)),
snapshot AS (SELECT * FROM ${checked_orders} WHERE source_file IN (SELECT source_file FROM routed WHERE route = 'etl')),
fact AS (SELECT order_id FROM sales_fact UNION ALL SELECT order_id FROM ${gated_orders})
SELECT 'reports' AS output_name, count(DISTINCT source_file) AS row_count, count(DISTINCT source_file) AS distinct_keys
FROM routed
UNION ALL SELECT 'audit', count(DISTINCT source_file), count(DISTINCT source_file) FROM routed
UNION ALL SELECT 'quarantine', count(*), count(DISTINCT order_id) FROM routed WHERE route = 'quarantine'
UNION ALL SELECT 'snapshot', count(*), count(DISTINCT order_id) FROM snapshot
UNION ALL SELECT 'rejects', count(*), count(DISTINCT order_id) FROM snapshot WHERE len(violations) > 0
UNION ALL SELECT 'fact', count(*), count(DISTINCT order_id) FROM fact
