SELECT rel_type, person_id AS start_id, movie_id AS end_id FROM view_credits
UNION ALL SELECT 'IN_GENRE', movie_id, genre_id FROM result_rels_in_genre
