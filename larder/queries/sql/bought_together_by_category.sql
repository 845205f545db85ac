SELECT (row_number() OVER (ORDER BY count(*) DESC, product_id_1, product_id_2))::INT AS rank,
    product_id_1, product_id_2, a.category, count(*) AS bought_together_count
FROM bought_together
JOIN products a ON a.product_id = product_id_1
JOIN products b ON b.product_id = product_id_2 AND a.category = b.category
GROUP BY product_id_1, product_id_2, a.category
