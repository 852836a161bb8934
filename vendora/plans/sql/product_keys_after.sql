SELECT product_id, CAST(1000 + row_number() OVER (ORDER BY product_id) AS BIGINT) AS surrogate_key
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)
