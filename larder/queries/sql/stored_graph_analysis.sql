WITH RECURSIVE
delivered AS (
    SELECT 1 AS delivery, customer_id, product_id, purchase_date FROM purchase_rows
    UNION ALL SELECT 2, customer_id, product_id, purchase_date FROM next_purchase_rows
),
merged_products AS (
    SELECT product_id, category
    FROM (SELECT 1 AS delivery, * FROM facts UNION ALL SELECT 2, * FROM next_facts)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY delivery DESC, arrived_at DESC, category DESC) = 1
),
ends AS MATERIALIZED (
    SELECT unnest(['Customer', 'Product']) AS label, unnest([customer_id, NULL]) AS number,
        unnest(['C' || customer_id, 'P' || product_id]) AS src, unnest(['P' || product_id, 'C' || customer_id]) AS dst
    FROM (SELECT DISTINCT customer_id, product_id, purchase_date FROM delivered)
),
flows AS MATERIALIZED (SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM ends),
scores(step, node, score) AS (
    SELECT DISTINCT 0, src, 0.15::DOUBLE FROM flows
    UNION ALL SELECT step + 1, dst, 0.15 + sum(share * score) FROM scores JOIN flows ON src = node WHERE step < 20 GROUP BY 1, 2
),
links AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS degree, count(*) OVER (PARTITION BY dst) AS holders
    FROM (SELECT DISTINCT * FROM ends)
),
pairs AS MATERIALIZED (
    SELECT a.label, a.number AS number_1, b.number AS number_2, a.src[2:] AS node_1, b.src[2:] AS node_2,
        count(*) / (any_value(a.degree + b.degree) - count(*)) AS jaccard, sum(1 / ln(a.holders)) AS adamic_adar
    FROM links a JOIN links b ON a.dst = b.dst AND a.src <> b.src
    GROUP BY ALL
),
delivered_pairs AS (
    SELECT delivery, a.product_id AS node_1, b.product_id AS node_2, customer_id, purchase_date
    FROM delivered a JOIN delivered b USING (delivery, customer_id, purchase_date)
    WHERE a.product_id < b.product_id
),
together AS (
    SELECT DISTINCT node_1, node_2, customer_id, purchase_date
    FROM delivered_pairs JOIN (
        SELECT delivery, node_1, node_2 FROM delivered_pairs GROUP BY delivery, node_1, node_2
        QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY count(*) DESC, node_1, node_2) <= 5
    ) USING (delivery, node_1, node_2)
),
contenders(analysis, label, number_1, number_2, node_1, node_2, score, is_rounded) AS (
    SELECT 'node_similarity', label, number_1, number_2, node_1, node_2, jaccard, false FROM pairs
    UNION ALL
    SELECT 'link_prediction', label, number_1, number_2, node_1, node_2, adamic_adar, true FROM pairs
    WHERE coalesce(number_1 < number_2, node_1 < node_2)
    UNION ALL
    SELECT 'product_pagerank', 'Product', NULL, NULL, product_id, NULL, coalesce(score, 0.15), true
    FROM merged_products LEFT JOIN scores ON step = 20 AND node = 'P' || product_id
    UNION ALL
    SELECT 'bought_together_by_category', 'Product', NULL, NULL, node_1, node_2, count(*), false
    FROM together
    JOIN merged_products a ON a.product_id = node_1
    JOIN merged_products b ON b.product_id = node_2 AND a.category = b.category
    GROUP BY node_1, node_2
)
SELECT analysis, (row_number() OVER (
    PARTITION BY analysis ORDER BY if(is_rounded, round(score, 6), score) DESC, label, number_1, number_2, node_1, node_2
))::INT AS rank, label, node_1, node_2, score
FROM contenders
QUALIFY rank <= 10
