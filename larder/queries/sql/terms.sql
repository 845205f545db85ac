-- The graph's terms, which every other statement in this folder may use.
WITH
facts AS (
    SELECT * RENAME (product_name AS product_id, product_in_avg_expiry_file AS category) FROM pricing_facts
),
next_facts AS (
    SELECT * RENAME (product_name AS product_id, product_in_avg_expiry_file AS category) FROM pricing_facts_next
),
purchase_rows AS (
    SELECT *, customer_id || '_' || product_id || '_' || purchase_date AS transaction_id
    FROM facts
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL
),
next_purchase_rows AS (
    SELECT *, customer_id || '_' || product_id || '_' || purchase_date AS transaction_id
    FROM next_facts
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL
),
resale_rows AS (
    SELECT customer_id AS seller, buying_customer_id AS buyer, selling_date, arrived_at
    FROM facts
    WHERE customer_id IS NOT NULL AND buying_customer_id IS NOT NULL AND selling_date IS NOT NULL
),
resales AS (SELECT DISTINCT seller, buyer, selling_date FROM resale_rows),
next_resales AS (
    SELECT DISTINCT customer_id AS seller, buying_customer_id AS buyer, selling_date
    FROM next_facts
    WHERE customer_id IS NOT NULL AND buying_customer_id IS NOT NULL AND selling_date IS NOT NULL
),
shoppers AS (
    SELECT customer_id, customer_name, email_id, arrived_at FROM facts WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, customer_name DESC, email_id DESC) = 1
),
next_shoppers AS (
    SELECT customer_id, customer_name, email_id FROM next_facts WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, customer_name DESC, email_id DESC) = 1
),
customers AS (
    SELECT * FROM shoppers
    UNION
    SELECT buyer, NULL, NULL, NULL FROM resales WHERE buyer NOT IN (SELECT customer_id FROM shoppers)
),
products AS (
    SELECT product_id, unit_price, category, avg_expiry_days FROM facts WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY arrived_at DESC, category DESC, unit_price DESC, avg_expiry_days DESC
    ) = 1
),
transactions AS (
    SELECT transaction_id, purchase_date, expected_expiry_date, expiry_date, expected_price FROM purchase_rows
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY arrived_at DESC, expected_expiry_date DESC, expiry_date DESC, expected_price DESC
    ) = 1
),
places AS (
    SELECT location_id, country_code, postal_code, place_name, latitude, longitude, accuracy
    FROM locations
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id
        ORDER BY arrived_at DESC, latitude DESC, longitude DESC, accuracy DESC,
            country_code DESC, postal_code DESC, place_name DESC
    ) = 1
),
purchases AS (
    SELECT customer_id, product_id, purchase_date, quantity, unit_price, transaction_id FROM purchase_rows
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, quantity DESC, unit_price DESC) = 1
),
next_purchases AS (
    SELECT customer_id, product_id, purchase_date, quantity, unit_price, transaction_id FROM next_purchase_rows
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, quantity DESC, unit_price DESC) = 1
),
consumptions AS (
    SELECT product_id, transaction_id, percentage_consumed FROM purchase_rows
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, percentage_consumed DESC) = 1
),
kept_addresses AS (
    SELECT customer_id, location_id FROM customer_locations
    WHERE customer_id IN (SELECT customer_id FROM customers) AND location_id IN (SELECT location_id FROM places)
),
homes AS (SELECT DISTINCT * FROM kept_addresses),
edges AS (
    SELECT 'PURCHASED' AS rel_type, 'Customer' AS src_label, customer_id::VARCHAR AS src,
        'Product' AS dst_label, product_id AS dst
    FROM purchases
    UNION ALL SELECT 'CONSUMED', 'Product', product_id, 'Transaction', transaction_id FROM purchases
    UNION ALL SELECT 'SOLD_TO', 'Customer', seller::VARCHAR, 'Customer', buyer::VARCHAR FROM resales
    UNION ALL SELECT 'LOCATED_AT', 'Customer', customer_id::VARCHAR, 'Location', location_id::VARCHAR FROM homes
),
walkable AS (
    SELECT rel_type, src_label, src, dst_label, dst FROM edges
    UNION SELECT rel_type, dst_label, dst, src_label, src FROM edges
),
bought AS (SELECT DISTINCT customer_id, product_id FROM purchases),
customer_degrees AS (SELECT customer_id, count(*) AS degree FROM bought GROUP BY ALL),
product_degrees AS (SELECT product_id, count(*) AS degree FROM bought GROUP BY ALL),
customer_overlaps AS (
    SELECT a.customer_id, b.customer_id AS other_id, count(*) AS common, sum(1 / ln(p.degree)) AS adamic_adar,
        count(*) / (any_value(x.degree) + any_value(y.degree) - count(*)) AS jaccard
    FROM bought a
    JOIN bought b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
    JOIN product_degrees p ON p.product_id = a.product_id
    JOIN customer_degrees x ON x.customer_id = a.customer_id
    JOIN customer_degrees y ON y.customer_id = b.customer_id
    GROUP BY 1, 2
),
product_overlaps AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS common, sum(1 / ln(c.degree)) AS adamic_adar,
        count(*) / (any_value(x.degree) + any_value(y.degree) - count(*)) AS jaccard
    FROM bought a
    JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    JOIN customer_degrees c ON c.customer_id = a.customer_id
    JOIN product_degrees x ON x.product_id = a.product_id
    JOIN product_degrees y ON y.product_id = b.product_id
    GROUP BY 1, 2
),
baskets AS (SELECT DISTINCT customer_id, purchase_date FROM purchases),
row_pairs AS (
    SELECT a.product_id AS product_id_1, b.product_id AS product_id_2, customer_id, purchase_date
    FROM purchase_rows a JOIN purchase_rows b USING (customer_id, purchase_date)
    WHERE a.product_id < b.product_id
),
basket_pairs AS (SELECT DISTINCT * FROM row_pairs),
bought_together AS (
    SELECT * FROM basket_pairs
    JOIN (
        SELECT product_id_1, product_id_2, count(*) AS pair_count FROM row_pairs
        GROUP BY ALL ORDER BY pair_count DESC, product_id_1, product_id_2 LIMIT 5
    ) USING (product_id_1, product_id_2)
),
contacts AS (
    SELECT a, b, min(selling_date) AS since
    FROM (SELECT seller AS a, buyer AS b, selling_date FROM resales UNION SELECT buyer, seller, selling_date FROM resales)
    WHERE a <> b
    GROUP BY ALL
),
regions AS (
    SELECT DISTINCT customer_id, country_code, admin_code1
    FROM customer_locations JOIN locations USING (location_id)
    WHERE customer_id IS NOT NULL AND country_code IS NOT NULL AND admin_code1 IS NOT NULL
),
usable_places AS (
    SELECT location_id, radians(latitude) AS phi, radians(longitude) AS lambda_
    FROM places WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
distances AS NOT MATERIALIZED (
    SELECT a.location_id, b.location_id AS other_location_id,
        2 * 6378140 * asin(sqrt(least(1, sin((b.phi - a.phi) / 2) ^ 2
            + cos(a.phi) * cos(b.phi) * sin((b.lambda_ - a.lambda_) / 2) ^ 2))) AS distance_m
    FROM usable_places a, usable_places b
),
home_distances AS NOT MATERIALIZED (
    SELECT a.customer_id, a.location_id, b.customer_id AS other_id, d.other_location_id, d.distance_m
    FROM homes a JOIN distances d USING (location_id) JOIN homes b ON b.location_id = d.other_location_id
)
