-- Without the generated id, whose values are arbitrary.
SELECT movie_id, id AS genre_id, 'IN_GENRE' AS rel_type
FROM (SELECT movie_id, unnest(genre_list) AS name FROM view_titles WHERE movie_id IS NOT NULL)
JOIN result_nodes_genre USING (name)
