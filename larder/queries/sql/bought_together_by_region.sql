SELECT country_code, admin_code1,
    (row_number() OVER (
        PARTITION BY country_code, admin_code1 ORDER BY count(*) DESC, product_id_1, product_id_2
    ))::INT AS rank,
    product_id_1, product_id_2, count(*) AS basket_count
FROM basket_pairs JOIN regions USING (customer_id)
GROUP BY country_code, admin_code1, product_id_1, product_id_2
QUALIFY rank <= 5
