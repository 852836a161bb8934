SELECT full_date, CAST(year(full_date) AS SMALLINT) AS year, CAST(month(full_date) AS SMALLINT) AS month,
       CAST(quarter(full_date) AS SMALLINT) AS quarter, CAST(isodow(full_date) % 7 + 1 AS SMALLINT) AS day_of_week
FROM (
    SELECT DISTINCT CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                              THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) END AS DATE) AS full_date
    FROM market_orders
) WHERE full_date IS NOT NULL
