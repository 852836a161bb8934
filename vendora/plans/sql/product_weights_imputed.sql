SELECT product_id, product_category_name,
    coalesce(CASE WHEN NOT isnan(product_weight_g) THEN CAST(product_weight_g AS DOUBLE) END,
             (SELECT quantile_disc(CAST(product_weight_g AS DOUBLE), 0.5) FROM products
              WHERE product_weight_g IS NOT NULL AND NOT isnan(product_weight_g))) AS product_weight_g
FROM products
