SELECT customer_id, upper(customer_city) AS customer_city, upper(customer_state) AS customer_state FROM customers
