WITH incoming AS (
    SELECT * EXCLUDE (source_file) FROM ${loadable_orders}
    QUALIFY source_file = max(source_file) OVER (PARTITION BY order_id)
)
SELECT *, 'kept' AS merge_action FROM sales_fact WHERE order_id NOT IN (SELECT order_id FROM incoming)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM sales_fact), 'updated', 'inserted') FROM incoming
