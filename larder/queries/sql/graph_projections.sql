SELECT if(rel_type = 'SOLD_TO', 'customers', 'customer_products') AS projection,
    src_label, src, dst_label, dst, count(*) AS weight
FROM (FROM edges UNION ALL SELECT rel_type, dst_label, dst, src_label, src FROM edges)
WHERE rel_type IN ('SOLD_TO', 'PURCHASED')
GROUP BY ALL
