WITH loaded AS (
    SELECT * FROM ${first_offers} WHERE order_id NOT IN (SELECT order_id FROM sales_fact)
), withdrawn AS (
    SELECT * FROM loaded
    WHERE source_file IN (SELECT source_file FROM ${file_verdicts} WHERE validation_status = 'WARNING')
)
SELECT *, NULL::VARCHAR AS source_file, 'kept' AS row_state FROM sales_fact
UNION ALL BY NAME
SELECT *, 'withdrawn' AS row_state FROM withdrawn
UNION ALL BY NAME
SELECT *, if(order_id IN (SELECT order_id FROM withdrawn), 'substituted', 'kept') AS row_state FROM ${gated_orders}
