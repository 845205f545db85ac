WITH counted AS (
    UNPIVOT (SELECT 'Customer' AS label, count(*) AS nodes, count(COLUMNS(* EXCLUDE arrived_at)) FROM customers)
        ON COLUMNS(* EXCLUDE (label, nodes))
    UNION ALL UNPIVOT (SELECT 'Product' AS label, count(*) AS nodes, count(COLUMNS(*)) FROM products)
        ON COLUMNS(* EXCLUDE (label, nodes))
    UNION ALL UNPIVOT (SELECT 'Transaction' AS label, count(*) AS nodes, count(COLUMNS(*)) FROM transactions)
        ON COLUMNS(* EXCLUDE (label, nodes))
    UNION ALL UNPIVOT (SELECT 'Location' AS label, count(*) AS nodes, count(COLUMNS(*)) FROM places)
        ON COLUMNS(* EXCLUDE (label, nodes))
)
SELECT label, name AS property,
    CASE WHEN name IN ('customer_id', 'location_id', 'avg_expiry_days', 'accuracy') THEN 'Long'
        WHEN name IN ('unit_price', 'expected_price', 'latitude', 'longitude') THEN 'Double'
        WHEN name IN ('purchase_date', 'expected_expiry_date', 'expiry_date') THEN 'Date'
        ELSE 'String' END AS property_type,
    value AS filled_count, value = nodes AS mandatory
FROM counted
WHERE value > 0
