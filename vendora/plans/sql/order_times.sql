-- with: silver
SELECT order_id,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_cast(order_approved_at AS TIMESTAMP) END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) END AS order_estimated_delivery_date
FROM market_orders
