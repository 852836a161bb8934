-- with: silver
SELECT * FROM silver_sellers
