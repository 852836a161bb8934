SELECT order_id, payment_sequential,
    CAST(nullif(regexp_extract(payment_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS payment_value
FROM order_payments
