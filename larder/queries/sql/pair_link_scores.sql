SELECT request_id,
    if(customer_id_1 <> customer_id_2, coalesce(common, 0), NULL) AS common_products,
    if(customer_id_1 <> customer_id_2, coalesce(o.jaccard, 0), NULL) AS jaccard,
    if(customer_id_1 <> customer_id_2, coalesce(o.adamic_adar, 0), NULL) AS adamic_adar
FROM pair_requests LEFT JOIN customer_overlaps o ON customer_id = customer_id_1 AND other_id = customer_id_2
