-- with: silver,
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(38,6))) AS paid FROM silver_payments GROUP BY order_id),
bought AS (
    SELECT customer_unique_id, CAST(order_purchase_timestamp AS DATE) AS day, paid
    FROM silver_orders JOIN silver_customers USING (customer_id) LEFT JOIN paid USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
),
buyers AS (
    SELECT customer_unique_id, CAST((SELECT max(day) FROM bought) - max(day) AS INT) AS days_since, count(*) AS orders,
           CAST(round(coalesce(sum(paid), 0), 2) AS DECIMAL(38,2)) AS spent
    FROM bought GROUP BY customer_unique_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INT) AS spend_score
FROM buyers
