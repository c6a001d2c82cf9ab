SELECT source_file, order_id,
       concat_ws(',',
           CASE WHEN r.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
           CASE WHEN r.product_id IS DISTINCT FROM s.product_id THEN 'product_id' END,
           CASE WHEN r.product_name IS DISTINCT FROM s.product_name THEN 'product_name' END,
           CASE WHEN r.category IS DISTINCT FROM s.category THEN 'category' END,
           CASE WHEN r.order_date IS DISTINCT FROM s.order_date THEN 'order_date' END,
           CASE WHEN r.quantity IS DISTINCT FROM s.quantity THEN 'quantity' END,
           CASE WHEN r.unit_price IS DISTINCT FROM s.unit_price THEN 'unit_price' END,
           CASE WHEN r.sales_amount IS DISTINCT FROM s.sales_amount THEN 'sales_amount' END,
           CASE WHEN r.region IS DISTINCT FROM s.region THEN 'region' END) AS changed_columns,
       s.revenue AS stored_revenue, r.revenue AS resent_revenue, r.revenue - s.revenue AS revenue_change
FROM ${loadable_orders} AS r JOIN ${fact_key_repair} AS s USING (order_id)
WHERE changed_columns <> ''
