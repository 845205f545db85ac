SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY jaccard DESC, other_id))::INT AS rank,
    other_id, common AS common_products, jaccard AS similarity
FROM customer_overlaps
QUALIFY rank <= 10
