-- with: silver
SELECT * FROM silver_customers
