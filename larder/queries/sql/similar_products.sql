SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY jaccard DESC, other_id))::INT AS rank,
    other_id, common AS common_customers, jaccard AS similarity
FROM product_overlaps
QUALIFY rank <= 10
