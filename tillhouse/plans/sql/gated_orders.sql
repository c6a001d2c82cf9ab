-- The rows that a gated load appends.
SELECT *
FROM ${loadable_orders}
WHERE source_file IN (SELECT source_file FROM ${file_verdicts} WHERE validation_status = 'PASSED')
  AND order_id NOT IN (SELECT order_id FROM sales_fact)
QUALIFY source_file = min(source_file) OVER (PARTITION BY order_id)
