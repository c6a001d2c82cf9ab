WITH offers AS (
    SELECT source_file, revenue,
           source_file = min(source_file) OVER same_order
               AND bool_and(validation_status = 'WARNING') OVER same_order
               AND order_id NOT IN (SELECT order_id FROM sales_fact) AS withheld
    FROM ${loadable_orders} JOIN ${file_verdicts} USING (source_file)
    WINDOW same_order AS (PARTITION BY order_id)
)
SELECT source_file, total_rows, count(withheld) AS loadable_orders, count(*) FILTER (withheld) AS withheld_orders,
       coalesce(sum(revenue) FILTER (withheld), 0)::DECIMAL(22, 2) AS withheld_revenue
FROM ${file_verdicts} LEFT JOIN offers USING (source_file)
WHERE validation_status = 'WARNING'
GROUP BY 1, 2
