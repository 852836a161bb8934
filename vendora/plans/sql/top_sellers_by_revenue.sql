-- with: silver, warehouse
SELECT s.seller_id, s.seller_state,
       CAST(round(sum(CAST(f.price AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS total_revenue_brl,
       count(*) AS items_sold
FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key
GROUP BY s.seller_id, s.seller_state
ORDER BY total_revenue_brl DESC NULLS FIRST, s.seller_id ASC
LIMIT 10
