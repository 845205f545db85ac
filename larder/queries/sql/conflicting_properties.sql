WITH stated AS (
    SELECT 'Customer' AS label, customer_id::VARCHAR AS node_id,
        unnest(['customer_name', 'email_id']) AS property, unnest([customer_name, email_id]) AS value
    FROM facts
    UNION
    SELECT 'Product', product_id, unnest(['unit_price', 'category', 'avg_expiry_days']),
        unnest([unit_price::VARCHAR, category, avg_expiry_days::VARCHAR])
    FROM facts
    UNION
    SELECT 'Transaction', transaction_id, unnest(['expected_expiry_date', 'expiry_date', 'expected_price']),
        unnest([expected_expiry_date::VARCHAR, expiry_date::VARCHAR, expected_price::VARCHAR])
    FROM purchase_rows
    UNION
    SELECT 'Location', location_id::VARCHAR,
        unnest(['country_code', 'postal_code', 'place_name', 'latitude', 'longitude', 'accuracy']),
        unnest([country_code, postal_code, place_name, (latitude + 0)::VARCHAR, (longitude + 0)::VARCHAR, accuracy::VARCHAR])
    FROM locations
)
SELECT label, node_id, property, count(*) AS value_count, bool_or(value IS NULL) AS has_null
FROM stated
WHERE node_id IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
