WITH
offers AS (
    SELECT DISTINCT customer_id, product_id FROM purchase_rows
    WHERE percentage_consumed < 100 AND buying_customer_id IS NULL AND expiry_date >= DATE '2025-01-01'
),
measured AS (
    SELECT o.customer_id, o.product_id, c.customer_id AS candidate_id, min(distance_m) AS distance_m
    FROM offers o
    JOIN bought c ON c.product_id = o.product_id AND c.customer_id <> o.customer_id
    JOIN homes a ON a.customer_id = o.customer_id
    JOIN homes b ON b.customer_id = c.customer_id
    JOIN distances d ON d.location_id = a.location_id AND d.other_location_id = b.location_id
    GROUP BY ALL
)
SELECT customer_id, product_id,
    (row_number() OVER (PARTITION BY customer_id, product_id ORDER BY round(distance_m, 3), candidate_id))::INT AS rank,
    candidate_id, distance_m
FROM measured
QUALIFY rank <= 5
