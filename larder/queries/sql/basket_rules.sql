WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS with_product FROM purchases)
SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS basket_count,
    count(*) / (SELECT count(*) FROM baskets) AS support,
    count(*) / a.with_product AS confidence,
    count(*) / a.with_product * (SELECT count(*) FROM baskets) / b.with_product AS lift
FROM held a JOIN held b USING (customer_id, purchase_date)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.with_product, b.with_product
HAVING count(*) >= 3
