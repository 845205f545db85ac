SELECT customer_id, product_id, purchase_date, quantity, unit_price, percentage_consumed, expiry_date, expected_price
FROM purchases JOIN consumptions USING (product_id, transaction_id) JOIN transactions USING (transaction_id, purchase_date)
