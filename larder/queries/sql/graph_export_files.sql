SELECT 'Customer' AS label, customer_id::VARCHAR AS node_id, customer_name AS name FROM customers
UNION ALL SELECT 'Product', product_id, product_id FROM products
UNION ALL SELECT 'Transaction', transaction_id, transaction_id FROM transactions
UNION ALL SELECT 'Location', location_id::VARCHAR, location_id::VARCHAR FROM places
