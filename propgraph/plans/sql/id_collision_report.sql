SELECT
    id,
    count(*) FILTER (label = 'Movie') AS n_movies,
    count(*) FILTER (label = 'Genre') AS n_genres,
    count(*) FILTER (label = 'Person') AS n_persons,
    CASE
        WHEN count(DISTINCT label) > 1 OR n_genres > 1 THEN 'collision'
        WHEN count(DISTINCT node) > 1 THEN 'conflict'
        ELSE 'repeat'
    END AS problem
FROM result_movie_graph_node_scan node
GROUP BY id HAVING count(*) > 1
