SELECT customer_id, location_id FROM homes
