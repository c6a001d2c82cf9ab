-- The one usable row that each file keeps of each order.
SELECT *, amount * units AS booked
FROM ${typed_rows}
WHERE order_id IS NOT NULL AND amount > 0
QUALIFY row_number() OVER (
    PARTITION BY source_file, order_id
    ORDER BY customer_id, product_id, product_name, category, order_date, quantity, unit_price, sales_amount, region
) = 1
