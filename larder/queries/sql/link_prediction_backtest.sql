WITH
earlier AS (SELECT a, b, count(*) OVER (PARTITION BY a) AS degree FROM contacts WHERE since < DATE '2024-10-01'),
later AS (SELECT a, b FROM contacts WHERE since >= DATE '2024-10-01'),
scored AS (
    SELECT x.b AS a, y.b, sum(1 / ln(x.degree)) AS score
    FROM earlier x JOIN earlier y ON x.a = y.a AND x.b <> y.b
    GROUP BY ALL
),
ranked AS (
    SELECT a, b, row_number() OVER (PARTITION BY a ORDER BY round(score, 6) DESC, b) AS rank
    FROM scored ANTI JOIN earlier USING (a, b)
),
counted AS (
    SELECT k::INT AS k,
        (SELECT count(*) FROM ranked WHERE rank <= k) AS suggestions,
        (SELECT count(*) FROM ranked JOIN later USING (a, b) WHERE rank <= k) AS hits,
        (SELECT count(*) FROM later) AS new_links
    FROM range(1, 11) AS steps(k)
)
SELECT *, hits / nullif(suggestions, 0) AS precision_at_k, hits / nullif(new_links, 0) AS recall_at_k FROM counted
