SELECT transaction_id, purchase_date, expected_expiry_date, expiry_date, expected_price FROM transactions
