SELECT movie_id, min(released) AS year FROM view_titles WHERE movie_id IS NOT NULL GROUP BY ALL
