WITH RECURSIVE reached(label, node_id, hops) USING KEY (label, node_id) AS (
    SELECT 'Customer', customer_id::VARCHAR, 0 FROM customers WHERE customer_id = 232
    UNION ALL
    SELECT DISTINCT dst_label, dst, r.hops + 1
    FROM reached r
    JOIN walkable ON src_label = r.label AND src = r.node_id
    ANTI JOIN recurring.reached known ON known.label = dst_label AND known.node_id = dst
)
FROM reached
