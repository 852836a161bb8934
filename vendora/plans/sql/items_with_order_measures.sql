-- with: silver, warehouse
SELECT i.order_id, i.order_item_id, p.payment_value, r.review_score
FROM silver_order_items i
JOIN silver_orders o ON i.order_id = o.order_id
LEFT JOIN order_payment_totals p ON i.order_id = p.order_id
LEFT JOIN order_review_means r ON i.order_id = r.order_id
