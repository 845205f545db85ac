SELECT src_label, rel_type, dst_label, count(*) AS edge_count
FROM (
    SELECT src_label, rel_type, dst_label FROM edges
    UNION ALL SELECT 'Product', 'BOUGHT_TOGETHER', 'Product' FROM bought_together
)
GROUP BY ALL
