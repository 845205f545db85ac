WITH RECURSIVE
walks(label, node_id, hops) AS (
    SELECT 'Customer', '232', 0
    UNION SELECT dst_label, dst, hops + 1 FROM walks JOIN walkable ON src_label = label AND src = node_id WHERE hops < 2
),
near AS (SELECT label, node_id, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT rel_type, src, dst, count(*) AS edge_count, a.hops AS src_hops, b.hops AS dst_hops
FROM edges
JOIN near a ON a.label = src_label AND a.node_id = src
JOIN near b ON b.label = dst_label AND b.node_id = dst
GROUP BY ALL
