-- Silver tables as DuckDB SQL over the raw tables: the statement of what the
-- cleaners return.  Times parse only from YYYY-MM-DD HH:MM:SS text naming a
-- real time; money only from plain decimal text.
silver_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           upper(customer_city) AS customer_city, upper(customer_state) AS customer_state
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
                     customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS first_row
        FROM customers WHERE customer_id IS NOT NULL
    ) WHERE first_row = 1
),
silver_orders AS (
    SELECT order_id, customer_id, order_status,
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
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                     order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
                     order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
                     order_estimated_delivery_date ASC NULLS LAST) AS first_row
        FROM market_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    ) WHERE first_row = 1
),
silver_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
        CAST(nullif(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS price,
        CAST(nullif(regexp_extract(freight_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS freight_value
    FROM (SELECT DISTINCT * FROM order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
silver_payments AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments,
        CAST(nullif(regexp_extract(payment_value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS payment_value
    FROM (SELECT DISTINCT * FROM order_payments)
    WHERE order_id IS NOT NULL
),
deduplicated_reviews AS (
    SELECT review_id, order_id, CAST(review_score AS DOUBLE) AS review_score, review_comment_title,
           review_comment_message, review_creation_date, review_answer_timestamp
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY order_id ASC NULLS LAST, review_score ASC NULLS LAST, review_comment_title ASC NULLS LAST,
                     review_comment_message ASC NULLS LAST, review_creation_date ASC NULLS LAST,
                     review_answer_timestamp ASC NULLS LAST) AS first_row
        FROM order_reviews
    ) WHERE first_row = 1
),
silver_reviews AS (
    SELECT review_id, order_id,
        coalesce(CASE WHEN NOT isnan(review_score) THEN review_score END,
                 (SELECT quantile_disc(review_score, 0.5) FROM deduplicated_reviews
                  WHERE review_score IS NOT NULL AND NOT isnan(review_score))) AS review_score,
        review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
    FROM deduplicated_reviews
),
silver_products AS (
    SELECT p.product_id, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
           CAST(p.product_weight_g AS DOUBLE) AS product_weight_g, p.product_length_cm, p.product_height_cm,
           p.product_width_cm, t.product_category_name_english AS product_category_name
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY product_category_name ASC NULLS LAST, product_name_lenght ASC NULLS LAST,
                     product_description_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
                     product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
                     product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS first_row
        FROM products WHERE product_id IS NOT NULL
    ) p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    WHERE p.first_row = 1
),
silver_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, upper(seller_city) AS seller_city, upper(seller_state) AS seller_state
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY seller_id
            ORDER BY seller_zip_code_prefix ASC NULLS LAST, seller_city ASC NULLS LAST,
                     seller_state ASC NULLS LAST) AS first_row
        FROM sellers WHERE seller_id IS NOT NULL
    ) WHERE first_row = 1
)
