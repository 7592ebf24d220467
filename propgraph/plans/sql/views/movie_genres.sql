SELECT DISTINCT movie_id, unnest(genre_list) AS genre FROM view_titles WHERE movie_id IS NOT NULL
