-- with: silver
SELECT CAST(year(order_purchase_timestamp) AS SMALLINT) AS year, CAST(month(order_purchase_timestamp) AS SMALLINT) AS month,
       payment_type, count(*) AS payments, CAST(round(sum(CAST(payment_value AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS total_value
FROM silver_payments JOIN silver_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
