-- with: silver, warehouse,
sold AS (
    SELECT product_category_name, full_date AS day, coalesce(sum(CAST(price AS DECIMAL(38,6))), 0) AS price
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
    WHERE product_category_name IS NOT NULL GROUP BY ALL
),
every_day AS (
    SELECT product_category_name, CAST(day AS DATE) AS day
    FROM (SELECT DISTINCT product_category_name FROM sold),
         (SELECT unnest(generate_series((SELECT min(day) FROM sold), (SELECT max(day) FROM sold), INTERVAL 1 DAY)) AS day)
),
totals AS (
    SELECT product_category_name, day, CAST(round(coalesce(sum(price) OVER (
        PARTITION BY product_category_name ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW), 0), 2) AS DECIMAL(38,2)) AS revenue
    FROM every_day LEFT JOIN sold USING (product_category_name, day)
)
SELECT t.product_category_name, t.day, t.revenue, b.revenue AS revenue_year_before,
       CASE WHEN b.revenue <> 0 THEN CAST(t.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM totals t LEFT JOIN totals b ON t.product_category_name = b.product_category_name AND b.day = t.day - 364
     AND b.day >= (SELECT min(day) FROM sold) + 27
