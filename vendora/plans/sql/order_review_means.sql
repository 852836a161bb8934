-- with: silver, warehouse
SELECT * FROM order_review_means
