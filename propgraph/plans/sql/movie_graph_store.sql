WITH judged AS (
    SELECT label AS name, row_number() OVER (
        PARTITION BY id ORDER BY list_position(['Movie', 'Genre', 'Person'], label)
    ) = 1 AS is_stored
    FROM result_movie_graph_node_scan
    UNION ALL
    SELECT rel_type, start_id IN (SELECT id FROM result_movie_graph_node_scan)
        AND end_id IN (SELECT id FROM result_movie_graph_node_scan)
    FROM view_movie_relationships
)
SELECT
    kind, name, count(is_stored) AS n_read,
    count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_skipped
FROM view_movie_graph_tables LEFT JOIN judged USING (name)
GROUP BY ALL
