WITH pairs AS (
    SELECT 'Customer' AS label, o.customer_id AS number_1, other_id AS number_2, o.customer_id::VARCHAR AS id_1,
        other_id::VARCHAR AS id_2, a.customer_name AS name_1, b.customer_name AS name_2, jaccard AS similarity
    FROM customer_overlaps o JOIN customers a USING (customer_id) JOIN customers b ON b.customer_id = other_id
    UNION ALL
    SELECT 'Product', NULL, NULL, product_id, other_id, product_id, other_id, jaccard FROM product_overlaps
)
SELECT (row_number() OVER (ORDER BY similarity DESC, label, number_1, number_2, id_1, id_2))::INT AS rank,
    label, id_1, id_2, name_1, name_2, similarity
FROM (FROM pairs ORDER BY similarity DESC, label, number_1, number_2, id_1, id_2 LIMIT 10)
