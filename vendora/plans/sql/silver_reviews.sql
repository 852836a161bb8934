-- with: silver
SELECT * FROM silver_reviews
