SELECT product_id_1, product_id_2, count(*) AS basket_count, max(purchase_date) AS last_purchase_date
FROM basket_pairs
GROUP BY ALL
