-- Parsed items without rows missing order, product or price (NULL or NaN).
SELECT * FROM (
    SELECT order_id, order_item_id, product_id, seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
        CAST(nullif(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS price,
        CAST(nullif(regexp_extract(freight_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS freight_value
    FROM order_items
) WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
