WITH
sized AS (SELECT a, b, count(*) OVER (PARTITION BY a) AS degree FROM contacts),
scored AS (
    SELECT x.b AS customer_id, y.b AS other_id, count(*) AS common_neighbours, sum(1 / ln(x.degree)) AS score
    FROM sized x JOIN sized y ON x.a = y.a AND x.b <> y.b
    GROUP BY ALL
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 6) DESC, other_id))::INT AS rank,
    other_id, common_neighbours, score
FROM scored ANTI JOIN contacts ON a = customer_id AND b = other_id
QUALIFY rank <= 10
