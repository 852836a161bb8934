-- with: silver,
counted AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS opens, CAST(order_delivered_customer_date AS DATE) AS closes
    FROM silver_orders
    WHERE order_purchase_timestamp IS NOT NULL
      AND (CAST(order_delivered_customer_date AS DATE) >= CAST(order_purchase_timestamp AS DATE)
           OR (order_delivered_customer_date IS NULL AND order_status NOT IN ('delivered', 'canceled', 'unavailable')))
),
days AS (
    SELECT CAST(unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY)) AS DATE) AS day FROM counted
)
SELECT day,
       (SELECT count(*) FROM counted WHERE opens = day) AS opened,
       (SELECT count(*) FROM counted WHERE closes = day) AS closed,
       (SELECT count(*) FROM counted WHERE opens <= day AND (closes IS NULL OR closes > day)) AS open_orders
FROM days
