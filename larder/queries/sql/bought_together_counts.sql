SELECT product_id_1, product_id_2, count(*) AS pair_count, count(DISTINCT (customer_id, purchase_date)) AS basket_count
FROM row_pairs
GROUP BY ALL
