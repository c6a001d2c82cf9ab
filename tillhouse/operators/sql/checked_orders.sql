-- Each file's conformed orders with the list of rules that they break.
SELECT * EXCLUDE (bad_unit_price, bad_sales_amount, bad_revenue),
       list_sort(list_distinct([
           CASE WHEN customer_id IS NULL THEN 'customer_id not_null' END,
           CASE WHEN product_id IS NULL THEN 'product_id not_null' END,
           CASE WHEN order_date IS NULL THEN 'order_date not_null' END,
           CASE WHEN quantity IS NULL THEN 'quantity not_null' END,
           CASE WHEN quantity <= 0 THEN 'quantity positive' END,
           CASE WHEN sales_amount <= 0 THEN 'sales_amount positive' END,
           CASE WHEN bad_unit_price THEN 'unit_price bad_number' END,
           CASE WHEN bad_sales_amount THEN 'sales_amount bad_number' END,
           CASE WHEN bad_revenue THEN 'revenue bad_number' END,
           CASE WHEN length(order_id) > 50 THEN 'order_id too_long' END,
           CASE WHEN length(customer_id) > 50 THEN 'customer_id too_long' END,
           CASE WHEN length(product_id) > 50 THEN 'product_id too_long' END,
           CASE WHEN length(product_name) > 255 THEN 'product_name too_long' END,
           CASE WHEN length(category) > 100 THEN 'category too_long' END,
           CASE WHEN length(region) > 50 THEN 'region too_long' END
       ])) AS violations
FROM ${conform_to_fact}
