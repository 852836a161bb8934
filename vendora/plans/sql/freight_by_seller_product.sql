-- with: silver
SELECT seller_id, product_id, sum(freight_value) AS freight_total, count(*) AS n_rows
FROM silver_order_items GROUP BY seller_id, product_id
