WITH RECURSIVE
flows AS (
    SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS share
    FROM (
        SELECT unnest(['C' || customer_id, 'P' || product_id]) AS src, unnest(['P' || product_id, 'C' || customer_id]) AS dst
        FROM purchases
    )
),
scores(step, node, score) AS (
    SELECT DISTINCT 0, src, if(src = 'C232', 0.15, 0)::DOUBLE FROM flows
    UNION ALL
    SELECT step + 1, dst, if(dst = 'C232', 0.15, 0) + sum(share * score)
    FROM scores JOIN flows ON src = node WHERE step < 20 GROUP BY step, dst
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, product_id))::INT AS rank, product_id, score
FROM products JOIN scores ON step = 20 AND node = 'P' || product_id
WHERE score > 0 AND product_id NOT IN (SELECT product_id FROM bought WHERE customer_id = 232)
QUALIFY rank <= 10
