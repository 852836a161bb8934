-- with: silver, warehouse
SELECT f.order_id, f.price, s.seller_id, s.seller_city, s.seller_state
FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_key
