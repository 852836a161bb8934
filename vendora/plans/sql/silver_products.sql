-- with: silver
SELECT * FROM silver_products
