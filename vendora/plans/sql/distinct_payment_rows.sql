SELECT DISTINCT * FROM order_payments
