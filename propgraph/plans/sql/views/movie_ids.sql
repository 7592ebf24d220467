SELECT DISTINCT movie_id FROM view_titles WHERE movie_id IS NOT NULL
