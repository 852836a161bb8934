-- with: silver
SELECT seller_id, seller_city, seller_state FROM silver_sellers
