WITH products AS (
    SELECT region, date_trunc('quarter', order_date)::DATE AS quarter_start, product_name, category,
           count(*) AS order_count, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue
    FROM sales_fact GROUP BY ALL
)
SELECT region, quarter_start,
       row_number() OVER (market ORDER BY total_revenue DESC, product_name, category)::INTEGER AS product_rank,
       product_name, category, order_count, total_revenue,
       CASE WHEN sum(total_revenue) OVER market > 0
            THEN total_revenue::DOUBLE / (sum(total_revenue) OVER market)::DOUBLE END AS revenue_share
FROM products
WINDOW market AS (PARTITION BY region, quarter_start)
QUALIFY product_rank <= 10
