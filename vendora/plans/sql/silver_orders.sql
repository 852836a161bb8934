-- with: silver
SELECT * FROM silver_orders
