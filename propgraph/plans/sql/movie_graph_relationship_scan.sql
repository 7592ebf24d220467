SELECT rel_type, person_id AS start_id, movie_id AS end_id, if(rel_type = 'ACTED_IN', roles, NULL) AS roles
FROM view_credits
UNION ALL SELECT rel_type, movie_id, genre_id, NULL FROM result_rels_in_genre
