WITH held AS (
    SELECT customer_id, purchase_date, category, count(*) OVER (PARTITION BY category) AS with_category
    FROM (SELECT DISTINCT customer_id, purchase_date, category FROM purchases JOIN products USING (product_id))
)
SELECT a.category AS category_1, b.category AS category_2, count(*) AS basket_count,
    count(*) * (SELECT count(*) FROM baskets) / (a.with_category * b.with_category) AS lift
FROM held a JOIN held b USING (customer_id, purchase_date)
WHERE a.category < b.category
GROUP BY a.category, b.category, a.with_category, b.with_category
