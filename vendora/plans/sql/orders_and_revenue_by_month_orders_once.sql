-- with: silver, warehouse
SELECT year, month, count(order_id) AS orders,
       CAST(round(sum(payment), 2) AS DECIMAL(38,2)) AS revenue_brl
FROM (
    SELECT d.year, d.month, f.order_id, max(CAST(f.payment_value AS DECIMAL(38,6))) AS payment
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY d.year, d.month, f.order_id
)
GROUP BY year, month ORDER BY year, month
