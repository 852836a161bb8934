-- with: silver
SELECT * FROM silver_order_items
