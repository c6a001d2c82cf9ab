-- Each product's rows with and without a category, and whether it is kept out of training.
SELECT product_id, product_name, count(category) AS labelled_rows, count(*) - count(category) AS unlabelled_rows,
       right(product_id, 1) IN ('0', '5') AS held_out
FROM sales_fact
WHERE product_name IS NOT NULL
GROUP BY 1, 2
