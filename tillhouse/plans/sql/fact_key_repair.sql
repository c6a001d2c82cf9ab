SELECT *, count(*) OVER same_order - 1 AS removed_rows,
       (sum(coalesce(revenue, 0)) OVER same_order - coalesce(revenue, 0))::DECIMAL(22, 2) AS removed_revenue
FROM sales_fact
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY processed_timestamp, customer_id, product_id, product_name, category, order_date, quantity,
             unit_price, sales_amount, revenue, year, month, quarter, region
) = 1
