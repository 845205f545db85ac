WITH ends AS (
    SELECT src_label AS label, src AS node_id, dst_label || ':' || dst AS other, true AS leaves FROM edges
    UNION ALL SELECT dst_label, dst, src_label || ':' || src, false FROM edges
)
SELECT label, node_id, count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree,
    count(DISTINCT other) FILTER (other <> label || ':' || node_id) AS neighbour_count
FROM (
    SELECT 'Customer' AS label, customer_id::VARCHAR AS node_id FROM customers
    UNION ALL SELECT 'Product', product_id FROM products
    UNION ALL SELECT 'Location', location_id::VARCHAR FROM places
)
LEFT JOIN ends USING (label, node_id)
GROUP BY label, node_id
