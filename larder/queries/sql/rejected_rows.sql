SELECT element, 'null_key' AS reason, customer_id, product_name, purchase_date, NULL::VARCHAR AS place_name, arrived_at
FROM pricing_facts, unnest(['Customer', 'Product', 'Transaction', 'PURCHASED']) AS elements(element)
WHERE CASE element
    WHEN 'Customer' THEN customer_id IS NULL
    WHEN 'Product' THEN product_name IS NULL
    WHEN 'Transaction' THEN customer_id IS NULL OR product_name IS NULL OR purchase_date IS NULL
    ELSE customer_id IS NOT NULL AND product_name IS NOT NULL AND purchase_date IS NULL END
UNION ALL
SELECT 'Location', 'null_key', NULL, NULL, NULL, place_name, arrived_at FROM locations WHERE location_id IS NULL
