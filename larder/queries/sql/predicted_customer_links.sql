SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY round(adamic_adar, 6) DESC, other_id))::INT AS rank,
    other_id, adamic_adar AS score
FROM customer_overlaps ANTI JOIN contacts ON a = customer_id AND b = other_id
QUALIFY rank <= 10
