-- with: silver, warehouse
SELECT p.product_category_name,
       CAST(round(sum(CAST(f.price AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS total_revenue_brl,
       count(*) AS items_sold
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
WHERE p.product_category_name IS NOT NULL
GROUP BY p.product_category_name
ORDER BY items_sold DESC NULLS FIRST, p.product_category_name ASC
LIMIT 10
