SELECT rel_type, event_date, count(*) AS edge_count, sum(stated)::BIGINT AS row_count,
    count(*) FILTER (first_arrival::DATE - event_date > 7) AS late_edges
FROM (
    SELECT 'PURCHASED' AS rel_type, purchase_date AS event_date, count(*) AS stated, min(arrived_at) AS first_arrival
    FROM purchase_rows GROUP BY customer_id, product_id, purchase_date
    UNION ALL
    SELECT 'SOLD_TO', selling_date, count(*), min(arrived_at) FROM resale_rows GROUP BY seller, buyer, selling_date
)
GROUP BY ALL
