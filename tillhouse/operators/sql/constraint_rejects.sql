WITH broken AS (
    SELECT source_file, order_id, split_part(violation, ' ', 1) AS column_name, split_part(violation, ' ', 2) AS rule
    FROM (SELECT source_file, order_id, unnest(violations) AS violation FROM ${checked_orders})
)
SELECT source_file, order_id, column_name, rule,
       CASE column_name
           WHEN 'order_id' THEN order_id WHEN 'customer_id' THEN customer_id WHEN 'product_id' THEN product_id
           WHEN 'product_name' THEN product_name WHEN 'category' THEN category WHEN 'order_date' THEN order_date
           WHEN 'quantity' THEN quantity WHEN 'unit_price' THEN unit_price WHEN 'sales_amount' THEN sales_amount
           WHEN 'region' THEN region
       END AS raw_value
FROM broken JOIN ${file_orders} USING (source_file, order_id)
