SELECT customer_id, product_id, purchase_date, quantity, unit_price FROM purchases
