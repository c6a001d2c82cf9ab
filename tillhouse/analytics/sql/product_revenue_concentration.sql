WITH ranked AS (
    SELECT product_id, sum(revenue)::DECIMAL(22, 2) AS total_revenue, row_number() OVER best_first AS product_rank,
           sum(sum(revenue)) OVER best_first AS so_far, sum(sum(revenue)) OVER () AS whole
    FROM sales_fact GROUP BY 1 HAVING sum(revenue) > 0
    WINDOW best_first AS (ORDER BY sum(revenue) DESC, product_id)
)
SELECT product_id, total_revenue, product_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - total_revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - total_revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
