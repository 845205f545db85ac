SELECT rel_type, src, dst, count(*) AS edge_count FROM edges GROUP BY ALL
