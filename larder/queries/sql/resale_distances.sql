SELECT seller AS selling_customer_id, buyer AS buying_customer_id, selling_date, min(distance_m) AS distance_m
FROM resales
LEFT JOIN homes a ON a.customer_id = seller
LEFT JOIN homes b ON b.customer_id = buyer
LEFT JOIN distances d ON d.location_id = a.location_id AND d.other_location_id = b.location_id
GROUP BY ALL
