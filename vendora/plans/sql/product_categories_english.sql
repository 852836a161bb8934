SELECT p.product_id, t.product_category_name_english AS english
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
