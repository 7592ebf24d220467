WITH degrees AS (
    SELECT node_id, count(dst) AS degree FROM view_node_ids LEFT JOIN view_neighbours ON src = node_id GROUP BY ALL
), closed AS (
    SELECT a.src AS node_id, count(*) AS n
    FROM view_neighbours a
    JOIN view_neighbours b ON a.src = b.src AND a.dst < b.dst
    JOIN view_neighbours c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY ALL
)
SELECT
    node_id, degree, coalesce(n, 0) AS n_triangles,
    2 * n_triangles / greatest(degree * (degree - 1), 1) AS clustering
FROM degrees LEFT JOIN closed USING (node_id)
