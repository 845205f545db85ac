WITH RECURSIVE
reached AS (
    SELECT seller AS source, buyer AS target FROM resales
    UNION SELECT source, buyer FROM reached JOIN resales ON seller = target
)
SELECT x.source AS customer_id, min(x.target) AS ring_id, count(*) AS ring_size
FROM reached x JOIN reached y ON x.source = y.target AND x.target = y.source
GROUP BY ALL
HAVING count(*) > 1
