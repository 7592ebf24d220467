-- Without the id, whose new values are arbitrary.
WITH listed AS (
    SELECT movie_id, id AS genre_id, name
    FROM (SELECT movie_id, unnest(genre_list) AS name FROM view_titles WHERE movie_id IS NOT NULL)
    JOIN result_nodes_genre USING (name)
), mentions AS (
    SELECT label, id AS old_id, if(label = 'Genre', name, '') AS genre_name, true AS is_row
    FROM result_movie_graph_node_scan
    UNION ALL SELECT 'Person', person_id, '', false FROM view_credits
    UNION ALL SELECT 'Movie', movie_id, '', false FROM view_credits
    UNION ALL SELECT 'Movie', movie_id, '', false FROM listed
    UNION ALL SELECT 'Genre', genre_id, name, false FROM listed
), entities AS (
    SELECT label, old_id, genre_name, count(*) FILTER (is_row) AS n_rows, count(*) FILTER (NOT is_row) AS n_ends
    FROM mentions GROUP BY ALL
)
SELECT label, old_id, genre_name, row_number() OVER (
    PARTITION BY old_id ORDER BY n_rows = 0, list_position(['Movie', 'Genre', 'Person'], label), genre_name
) > 1 AS moved, n_rows, n_ends
FROM entities
