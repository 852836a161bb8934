-- with: silver, warehouse
SELECT * FROM order_payment_totals
