-- with: silver
SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (days > 0) AS late_orders,
       count(*) FILTER (days > 0) / count(*) AS late_share, avg(days) FILTER (days > 0) AS mean_days_late
FROM (SELECT customer_id, date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days
      FROM silver_orders WHERE order_status = 'delivered') JOIN silver_customers USING (customer_id)
WHERE days IS NOT NULL GROUP BY customer_state
