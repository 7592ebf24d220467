SELECT DISTINCT person_id, movie_id FROM view_credits
