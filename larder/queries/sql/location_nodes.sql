SELECT location_id, country_code, postal_code, place_name, latitude, longitude, accuracy FROM places
