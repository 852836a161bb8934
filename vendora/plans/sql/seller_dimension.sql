-- with: silver, warehouse
SELECT * FROM dim_seller
