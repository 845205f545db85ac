SELECT product_id, unit_price, category, avg_expiry_days FROM products
