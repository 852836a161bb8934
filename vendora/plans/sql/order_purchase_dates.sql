-- with: silver
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM silver_orders
