SELECT 'SOLD_TO' AS rel_type, (SELECT count(*) FROM resales) AS edge_count,
    (SELECT count(*) FROM facts WHERE buying_customer_id IS NOT NULL OR selling_date IS NOT NULL)
        - (SELECT count(*) FROM resale_rows) AS dropped_rows
UNION ALL
SELECT 'LOCATED_AT', (SELECT count(*) FROM homes),
    (SELECT count(*) FROM customer_locations) - (SELECT count(*) FROM kept_addresses)
