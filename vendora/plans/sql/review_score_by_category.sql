-- with: silver, warehouse
SELECT p.product_category_name, avg(f.review_score) AS avg_review_score
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
WHERE p.product_category_name IS NOT NULL
GROUP BY p.product_category_name
