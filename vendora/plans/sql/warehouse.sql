-- A first load of the star schema over the silver CTEs: dimensions keyed by
-- the rank of their natural key, fact rows with per-order payment totals and
-- mean review scores.
order_payment_totals AS (
    SELECT order_id, sum(payment_value) AS payment_value
    FROM silver_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
order_review_means AS (
    SELECT order_id, avg(review_score) AS review_score
    FROM silver_reviews WHERE order_id IS NOT NULL GROUP BY order_id
),
fact_rows AS (
    SELECT i.order_id, CAST(o.order_purchase_timestamp AS DATE) AS full_date, o.customer_id,
           i.product_id, i.seller_id, i.price, i.freight_value, p.payment_value, r.review_score
    FROM silver_order_items i
    JOIN silver_orders o ON i.order_id = o.order_id
    LEFT JOIN order_payment_totals p ON i.order_id = p.order_id
    LEFT JOIN order_review_means r ON i.order_id = r.order_id
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_key, full_date,
           CAST(year(full_date) AS SMALLINT) AS year, CAST(month(full_date) AS SMALLINT) AS month,
           CAST(quarter(full_date) AS SMALLINT) AS quarter,
           CAST(isodow(full_date) % 7 + 1 AS SMALLINT) AS day_of_week
    FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS full_date
          FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL)
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key,
           customer_id, customer_unique_id, customer_city, customer_state
    FROM silver_customers
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
           product_id, product_category_name, product_weight_g
    FROM (
        SELECT product_id, product_category_name, product_weight_g, row_number() OVER (
            PARTITION BY product_id
            ORDER BY product_category_name ASC NULLS LAST, product_weight_g ASC NULLS LAST) AS first_row
        FROM silver_products
    ) WHERE first_row = 1
),
dim_seller AS (
    SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key,
           seller_id, seller_city, seller_state
    FROM silver_sellers
),
fact_sales AS (
    SELECT d.date_key, c.customer_key, pr.product_key, s.seller_key, f.order_id,
           f.price, f.freight_value, f.payment_value, f.review_score
    FROM fact_rows f
    LEFT JOIN dim_date d ON f.full_date = d.full_date
    LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
    LEFT JOIN dim_product pr ON f.product_id = pr.product_id
    LEFT JOIN dim_seller s ON f.seller_id = s.seller_id
)
