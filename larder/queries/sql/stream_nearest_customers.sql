SELECT a.customer_id, a.location_id,
    (row_number() OVER (
        PARTITION BY a.customer_id, a.location_id ORDER BY round(distance_m, 3), b.customer_id, b.location_id
    ))::INT AS rank,
    b.customer_id AS neighbour_id, b.location_id AS neighbour_location_id, distance_m
FROM (SELECT DISTINCT customer_id, location_id FROM customer_locations_next) a
JOIN distances d USING (location_id)
JOIN homes b ON b.location_id = d.other_location_id AND a.customer_id <> b.customer_id
QUALIFY rank <= 5
