-- with: silver,
baskets AS (SELECT DISTINCT order_id, product_id FROM silver_order_items WHERE order_id IN (SELECT order_id FROM silver_orders)),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, other_product_id, orders_together, orders_together / a.n AS confidence,
       (orders_together / a.n) / (b.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs p JOIN sold a ON p.product_id = a.product_id JOIN sold b ON other_product_id = b.product_id
