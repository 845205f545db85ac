SELECT customer_id, location_id, count(DISTINCT other_id) FILTER (other_id <> customer_id) AS nearby_customers
FROM home_distances
WHERE round(distance_m, 3) <= 2000
GROUP BY ALL
