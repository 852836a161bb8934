-- with: silver
SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items FROM silver_order_items GROUP BY seller_id
