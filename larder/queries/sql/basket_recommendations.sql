WITH
companions AS (
    SELECT a.product_id AS owned, b.product_id, count(*) AS weight
    FROM purchases a JOIN purchases b USING (customer_id, purchase_date)
    WHERE a.product_id <> b.product_id
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) <= 10
),
scored AS (
    SELECT customer_id, c.product_id, sum(weight)::BIGINT AS score
    FROM bought b JOIN companions c ON c.owned = b.product_id
    GROUP BY ALL
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS rank,
    product_id, score
FROM scored ANTI JOIN bought USING (customer_id, product_id)
QUALIFY rank <= 5
