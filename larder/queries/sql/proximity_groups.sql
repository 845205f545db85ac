WITH RECURSIVE
steps AS (SELECT DISTINCT location_id AS a, other_location_id AS b FROM home_distances WHERE round(distance_m, 3) <= 1000),
reached AS (
    SELECT a AS root, a AS location_id FROM steps GROUP BY a HAVING min(b) = a
    UNION SELECT root, b FROM reached JOIN steps ON a = location_id WHERE b > root
),
named AS (SELECT location_id, min(root) AS group_id FROM reached GROUP BY ALL)
SELECT customer_id, location_id, group_id, count(DISTINCT customer_id) OVER (PARTITION BY group_id) AS group_customers
FROM homes JOIN named USING (location_id)
