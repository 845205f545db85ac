WITH RECURSIVE
flows AS (
    SELECT seller AS src, buyer AS dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY seller) AS share FROM resales
    UNION ALL SELECT customer_id, customer_id, 0 FROM customers
),
scores(step, customer_id, score) AS (
    SELECT 0, customer_id, 0.15::DOUBLE FROM customers
    UNION ALL
    SELECT step + 1, dst, 0.15 + sum(share * score) FROM scores JOIN flows ON src = customer_id WHERE step < 20 GROUP BY 1, 2
)
SELECT customer_id, score FROM scores WHERE step = 20
