WITH RECURSIVE
flows AS (
    SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS share
    FROM (
        SELECT unnest(['C' || customer_id, 'P' || product_id]) AS src, unnest(['P' || product_id, 'C' || customer_id]) AS dst
        FROM purchases
    )
),
scores(step, node, score) AS (
    SELECT DISTINCT 0, src, 0.15::DOUBLE FROM flows
    UNION ALL SELECT step + 1, dst, 0.15 + sum(share * score) FROM scores JOIN flows ON src = node WHERE step < 20 GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY round(coalesce(s.score, 0.15), 6) DESC, product_id))::INT AS rank,
    product_id, coalesce(s.score, 0.15) AS score
FROM products LEFT JOIN scores s ON step = 20 AND node = 'P' || product_id
QUALIFY rank <= 10
