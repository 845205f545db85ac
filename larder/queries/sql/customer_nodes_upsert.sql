SELECT customer_id,
    if(n.customer_id IS NULL, c.customer_name, n.customer_name) AS customer_name,
    if(n.customer_id IS NULL, c.email_id, n.email_id) AS email_id,
    CASE WHEN c.customer_id IS NULL THEN 'created'
        WHEN n.customer_id IS NOT NULL
            AND (n.customer_name IS DISTINCT FROM c.customer_name OR n.email_id IS DISTINCT FROM c.email_id) THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM (SELECT customer_id FROM customers UNION SELECT customer_id FROM next_shoppers UNION SELECT buyer FROM next_resales)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN next_shoppers n USING (customer_id)
