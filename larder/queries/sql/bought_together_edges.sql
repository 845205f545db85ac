SELECT product_id_1, product_id_2, customer_id, purchase_date, pair_count FROM bought_together
