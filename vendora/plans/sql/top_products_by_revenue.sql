-- with: silver
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS FIRST, product_id ASC) AS INTEGER) AS rank,
       product_id, revenue
FROM (
    SELECT product_id, CAST(round(sum(CAST(price AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS revenue
    FROM silver_order_items WHERE product_id IS NOT NULL GROUP BY product_id
)
ORDER BY rank LIMIT 10
