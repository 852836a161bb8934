-- with: silver, warehouse
SELECT c.customer_state, count(DISTINCT f.order_id) AS orders,
       CAST(round(sum(CAST(f.payment_value AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_state
