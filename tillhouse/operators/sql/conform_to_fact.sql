WITH cents AS (
    SELECT *,
           CASE WHEN abs(price) < 0.001 THEN 0 WHEN abs(price) < 1e11
                THEN try_cast(price::VARCHAR AS DECIMAL(10, 2)) END::DECIMAL(10, 2) AS price_cents,
           CASE WHEN abs(amount) < 0.001 THEN 0 WHEN abs(amount) < 1e11
                THEN try_cast(amount::VARCHAR AS DECIMAL(12, 2)) END::DECIMAL(12, 2) AS amount_cents,
           CASE WHEN abs(booked) < 0.001 THEN 0 WHEN abs(booked) < 1e11
                THEN try_cast(booked::VARCHAR AS DECIMAL(12, 2)) END::DECIMAL(12, 2) AS booked_cents
    FROM ${file_orders}
)
SELECT order_id, customer_id, product_id, product_name, category, order_day AS order_date, units AS quantity,
       price_cents AS unit_price, amount_cents AS sales_amount, booked_cents AS revenue,
       year(order_day)::INTEGER AS year, month(order_day)::INTEGER AS month, quarter(order_day)::INTEGER AS quarter,
       region, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS processed_timestamp, source_file,
       cents.unit_price IS NOT NULL AND price_cents IS NULL AS bad_unit_price,
       amount_cents IS NULL AS bad_sales_amount,
       booked IS NOT NULL AND booked_cents IS NULL AS bad_revenue
FROM cents
