WITH pairs AS (
    SELECT 'Customer' AS label, customer_id AS number_1, other_id AS number_2,
        customer_id::VARCHAR AS node_1, other_id::VARCHAR AS node_2, adamic_adar AS score
    FROM customer_overlaps WHERE customer_id < other_id
    UNION ALL
    SELECT 'Product', NULL, NULL, product_id, other_id, adamic_adar FROM product_overlaps WHERE product_id < other_id
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, label, number_1, number_2, node_1, node_2))::INT AS rank,
    label, node_1, node_2, score
FROM (FROM pairs ORDER BY round(score, 6) DESC, label, number_1, number_2, node_1, node_2 LIMIT 10)
