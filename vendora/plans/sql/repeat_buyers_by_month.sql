-- with: silver
SELECT CAST(year AS SMALLINT) AS year, CAST(month AS SMALLINT) AS month, count(*) AS buyers, count(*) FILTER (n > 1) AS repeat_buyers
FROM (SELECT year(order_purchase_timestamp) AS year, month(order_purchase_timestamp) AS month, customer_unique_id, count(*) AS n
      FROM silver_orders JOIN silver_customers USING (customer_id)
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL)
GROUP BY year, month
