WITH
twos AS (SELECT customer_id, purchase_date, [product_id_1, product_id_2] AS product_ids FROM basket_pairs),
threes AS (
    SELECT customer_id, purchase_date, list_append(product_ids, product_id) AS product_ids
    FROM (FROM twos QUALIFY count(*) OVER (PARTITION BY product_ids) >= 5) s
    JOIN purchases USING (customer_id, purchase_date)
    WHERE product_id > s.product_ids[-1]
),
fours AS (
    SELECT customer_id, purchase_date, list_append(product_ids, product_id) AS product_ids
    FROM (FROM threes QUALIFY count(*) OVER (PARTITION BY product_ids) >= 5) s
    JOIN purchases USING (customer_id, purchase_date)
    WHERE product_id > s.product_ids[-1]
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS basket_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ALL
HAVING count(*) >= 5 AND count(*) * 100000 >= (SELECT count(*) FROM baskets)
