SELECT id, 'Movie' AS label, * EXCLUDE id FROM result_nodes_movie
UNION ALL BY NAME SELECT 'Person' AS label, * FROM result_nodes_person
UNION ALL BY NAME SELECT 'Genre' AS label, * FROM result_nodes_genre
