WITH ranked AS (
    SELECT a.customer_id, a.location_id,
        row_number() OVER (
            PARTITION BY a.customer_id, a.location_id ORDER BY round(distance_m, 3) NULLS LAST, b.customer_id, b.location_id
        ) AS rank,
        b.customer_id AS neighbour_id, b.location_id AS neighbour_location_id, distance_m
    FROM homes a
    JOIN homes b ON a.customer_id <> b.customer_id
    LEFT JOIN distances d ON d.location_id = a.location_id AND d.other_location_id = b.location_id
    QUALIFY rank <= 5
)
SELECT customer_id, location_id, rank::INT AS rank, customer_name, latitude, longitude,
    neighbour_id, neighbour_location_id, distance_m, 'proximity' AS reason
FROM ranked JOIN customers USING (customer_id) JOIN places USING (location_id)
