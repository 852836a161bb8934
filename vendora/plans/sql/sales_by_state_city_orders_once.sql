-- with: silver, warehouse
SELECT customer_state, customer_city, count(order_id) AS orders,
       CAST(round(sum(payment), 2) AS DECIMAL(38,2)) AS revenue
FROM (
    SELECT c.customer_state, c.customer_city, f.order_id, max(CAST(f.payment_value AS DECIMAL(38,6))) AS payment
    FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
    GROUP BY c.customer_state, c.customer_city, f.order_id
)
GROUP BY customer_state, customer_city
