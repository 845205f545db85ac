SELECT customer_id, product_id, purchase_date,
    if(n.transaction_id IS NULL, p.quantity, n.quantity) AS quantity,
    if(n.transaction_id IS NULL, p.unit_price, n.unit_price) AS unit_price,
    CASE WHEN p.transaction_id IS NULL THEN 'created'
        WHEN n.transaction_id IS NOT NULL
            AND (n.quantity IS DISTINCT FROM p.quantity OR n.unit_price IS DISTINCT FROM p.unit_price) THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM purchases p FULL JOIN next_purchases n USING (customer_id, product_id, purchase_date)
