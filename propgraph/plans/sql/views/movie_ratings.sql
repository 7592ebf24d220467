SELECT movie_id, rating, votes FROM view_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY votes DESC, rating DESC) = 1
