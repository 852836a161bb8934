-- with: silver
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.customer_id, o.order_purchase_timestamp
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
