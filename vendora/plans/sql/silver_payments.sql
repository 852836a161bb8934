-- with: silver
SELECT * FROM silver_payments
