WITH closed AS (
    SELECT x.a, count(*) AS triangles
    FROM contacts x JOIN contacts y ON x.a = y.a AND x.b < y.b JOIN contacts z ON z.a = x.b AND z.b = y.b
    GROUP BY ALL
)
SELECT a AS customer_id, degree AS neighbour_count, coalesce(triangles, 0) AS triangle_count,
    if(degree = 1, 0, coalesce(triangles, 0) / (degree * (degree - 1) / 2)) AS clustering
FROM (SELECT a, count(*) AS degree FROM contacts GROUP BY ALL) LEFT JOIN closed USING (a)
