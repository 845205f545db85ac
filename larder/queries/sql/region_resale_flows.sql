SELECT a.country_code AS from_country, a.admin_code1 AS from_region, b.country_code AS to_country, b.admin_code1 AS to_region,
    count(*) AS resale_count, count(DISTINCT seller) AS seller_count, count(DISTINCT buyer) AS buyer_count
FROM resales JOIN regions a ON a.customer_id = seller JOIN regions b ON b.customer_id = buyer
GROUP BY ALL
