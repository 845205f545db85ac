WITH
stored AS (
    SELECT 'Customer' AS element, customer_id::VARCHAR AS id, [customer_name, email_id] AS properties FROM customers
    UNION ALL SELECT 'Product', product_id, [category, unit_price::VARCHAR, avg_expiry_days::VARCHAR] FROM products
    UNION ALL SELECT 'Transaction', transaction_id,
        [expected_expiry_date::VARCHAR, expiry_date::VARCHAR, expected_price::VARCHAR] FROM transactions
    UNION ALL SELECT 'Location', location_id::VARCHAR,
        [latitude::VARCHAR, longitude::VARCHAR, accuracy::VARCHAR, country_code, postal_code, place_name] FROM places
    UNION ALL SELECT 'PURCHASED', transaction_id, [quantity::VARCHAR, unit_price::VARCHAR] FROM purchases
    UNION ALL SELECT 'CONSUMED', transaction_id, [percentage_consumed::VARCHAR] FROM consumptions
    UNION ALL SELECT 'SOLD_TO', concat_ws(' ', seller, buyer, selling_date), [] FROM resales
    UNION ALL SELECT 'LOCATED_AT', concat_ws(' ', customer_id, location_id), [] FROM homes
),
known AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM next_shoppers
),
incoming AS (
    SELECT 'Customer' AS element, customer_id::VARCHAR AS id, [customer_name, email_id] AS properties FROM next_shoppers
    UNION ALL SELECT DISTINCT 'Customer', buyer::VARCHAR, [] FROM next_resales WHERE buyer NOT IN (FROM known)
    UNION ALL SELECT 'Product', product_id, [category, unit_price::VARCHAR, avg_expiry_days::VARCHAR]
        FROM next_facts WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY arrived_at DESC, category DESC, unit_price DESC, avg_expiry_days DESC
        ) = 1
    UNION ALL SELECT 'Transaction', transaction_id,
        [expected_expiry_date::VARCHAR, expiry_date::VARCHAR, expected_price::VARCHAR]
        FROM next_purchase_rows
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY arrived_at DESC, expected_expiry_date DESC, expiry_date DESC, expected_price DESC
        ) = 1
    UNION ALL SELECT 'Location', location_id::VARCHAR,
        [latitude::VARCHAR, longitude::VARCHAR, accuracy::VARCHAR, country_code, postal_code, place_name]
        FROM locations_next WHERE location_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY location_id
            ORDER BY arrived_at DESC, latitude DESC, longitude DESC, accuracy DESC,
                country_code DESC, postal_code DESC, place_name DESC
        ) = 1
    UNION ALL SELECT 'PURCHASED', transaction_id, [quantity::VARCHAR, unit_price::VARCHAR] FROM next_purchases
    UNION ALL SELECT 'CONSUMED', transaction_id, [percentage_consumed::VARCHAR] FROM next_purchase_rows
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, percentage_consumed DESC) = 1
    UNION ALL SELECT 'SOLD_TO', concat_ws(' ', seller, buyer, selling_date), [] FROM next_resales
    UNION ALL SELECT DISTINCT 'LOCATED_AT', concat_ws(' ', customer_id, location_id), [] FROM customer_locations_next
        WHERE location_id IN (SELECT location_id FROM locations_next)
            AND customer_id IN (FROM known UNION SELECT buyer FROM next_resales)
),
outcomes AS (
    SELECT element,
        CASE WHEN s.id IS NULL THEN 'created'
            WHEN i.id IS NOT NULL AND i.properties IS DISTINCT FROM s.properties THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM stored s FULL JOIN incoming i USING (element, id)
)
SELECT element,
    count(*) FILTER (outcome = 'created') AS created,
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'unchanged') AS unchanged,
    count(outcome) AS stored_rows
FROM unnest([
    'Customer', 'Product', 'Transaction', 'Location', 'PURCHASED', 'CONSUMED', 'SOLD_TO', 'LOCATED_AT'
]) AS elements(element)
LEFT JOIN outcomes USING (element)
GROUP BY ALL
