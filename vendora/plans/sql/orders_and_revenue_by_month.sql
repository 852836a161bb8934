-- with: silver, warehouse
SELECT d.year, d.month, count(DISTINCT f.order_id) AS orders,
       CAST(round(sum(CAST(f.payment_value AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS revenue_brl
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month ORDER BY d.year, d.month
