SELECT element, input_rows, input_rows - usable_rows AS skipped_rows, stored_rows
FROM (VALUES
    ('Customer', (SELECT count(*) FROM facts), (SELECT count(customer_id) FROM facts), (SELECT count(*) FROM customers)),
    ('Product', (SELECT count(*) FROM facts), (SELECT count(product_id) FROM facts), (SELECT count(*) FROM products)),
    ('Transaction', (SELECT count(*) FROM facts), (SELECT count(*) FROM purchase_rows), (SELECT count(*) FROM purchases)),
    ('PURCHASED', (SELECT count(*) FROM facts), (SELECT count(*) FROM purchase_rows), (SELECT count(*) FROM purchases)),
    ('CONSUMED', (SELECT count(*) FROM facts), (SELECT count(*) FROM purchase_rows), (SELECT count(*) FROM purchases)),
    ('SOLD_TO', (SELECT count(*) FROM facts), (SELECT count(*) FROM resale_rows), (SELECT count(*) FROM resales)),
    ('Location', (SELECT count(*) FROM locations), (SELECT count(location_id) FROM locations),
        (SELECT count(*) FROM places)),
    ('LOCATED_AT', (SELECT count(*) FROM customer_locations), (SELECT count(*) FROM kept_addresses),
        (SELECT count(*) FROM homes))
) AS counts(element, input_rows, usable_rows, stored_rows)
