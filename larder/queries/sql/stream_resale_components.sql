WITH RECURSIVE
traders AS (SELECT seller AS customer_id FROM resales UNION SELECT buyer FROM resales),
roots AS (SELECT customer_id FROM traders ANTI JOIN contacts ON a = customer_id AND b < a),
reached AS (
    SELECT customer_id AS root, customer_id FROM roots
    UNION SELECT root, b FROM reached JOIN contacts ON a = customer_id WHERE b > root
)
SELECT customer_id, min(root) AS component_id FROM reached GROUP BY ALL
