SELECT DISTINCT customer_id, l.* EXCLUDE arrived_at FROM customer_locations JOIN locations l USING (location_id)
