-- with: silver, warehouse
SELECT s.seller_id, avg(f.review_score) AS avg_review_score
FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key
GROUP BY s.seller_id
