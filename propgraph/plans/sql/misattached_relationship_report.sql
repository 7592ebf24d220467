WITH ends AS (
    SELECT person_id AS id, 'Person' AS expected_label FROM view_credits
    UNION ALL SELECT movie_id, 'Movie' FROM view_credits
    UNION ALL SELECT movie_id, 'Movie' FROM result_rels_in_genre
    UNION ALL SELECT genre_id, 'Genre' FROM result_rels_in_genre
), holders AS (
    SELECT id, arg_min(label, list_position(['Movie', 'Genre', 'Person'], label)) AS stored_label
    FROM result_movie_graph_node_scan GROUP BY id
)
SELECT id, expected_label, stored_label, count(*) AS n_relationships
FROM ends JOIN holders USING (id)
WHERE expected_label <> stored_label
GROUP BY ALL
