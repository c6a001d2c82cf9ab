WITH priced AS (SELECT * FROM sales_fact WHERE unit_price > 0),
medians AS (
    SELECT product_id, median(unit_price::DECIMAL(11, 3)) AS median_price FROM priced GROUP BY 1 HAVING count(*) >= 5
)
SELECT order_id, product_id, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction,
       count(*) AS row_count
FROM priced JOIN medians USING (product_id)
WHERE unit_price > 5 * median_price OR median_price > 5 * unit_price
GROUP BY ALL
