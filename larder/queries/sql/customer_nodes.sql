SELECT customer_id, customer_name, email_id, customer_id NOT IN (SELECT customer_id FROM shoppers) AS is_stub
FROM customers
