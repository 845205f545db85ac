WITH RECURSIVE
roots AS (SELECT customer_id FROM customers ANTI JOIN contacts ON a = customer_id AND b < a),
reached AS (
    SELECT customer_id AS root, customer_id FROM roots
    UNION SELECT root, b FROM reached JOIN contacts ON a = customer_id WHERE b > root
),
named AS (SELECT customer_id, min(root) AS component_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM named
