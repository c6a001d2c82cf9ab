WITH sums AS (
    SELECT year, month, category, count(*) AS total_rows, count(revenue + unit_price) AS comparable_rows,
           count(*) FILTER (revenue <> unit_price::DECIMAL(25, 2) * quantity) AS changed_rows,
           coalesce(sum(revenue) FILTER (unit_price IS NOT NULL), 0)::DECIMAL(22, 2) AS booked_revenue,
           coalesce(sum(unit_price::DECIMAL(25, 2) * quantity) FILTER (revenue IS NOT NULL), 0)::DECIMAL(32, 2)
               AS restated_revenue
    FROM sales_fact GROUP BY ALL
)
SELECT *, (booked_revenue - restated_revenue)::DECIMAL(32, 2) AS overstatement,
       booked_revenue::DOUBLE / nullif(restated_revenue, 0)::DOUBLE AS booked_ratio
FROM sums
