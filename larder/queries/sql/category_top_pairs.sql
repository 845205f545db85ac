SELECT a.category,
    (row_number() OVER (PARTITION BY a.category ORDER BY count(*) DESC, product_id_1, product_id_2))::INT AS rank,
    product_id_1, product_id_2, count(*) AS bought_together_count
FROM basket_pairs
JOIN products a ON a.product_id = product_id_1
JOIN products b ON b.product_id = product_id_2 AND a.category = b.category
GROUP BY a.category, product_id_1, product_id_2
QUALIFY rank <= 5
