SELECT
    person_id, count(*) AS n_movies, min(year) AS first_year, max(year) AS last_year, avg(rating) AS mean_rating,
    first(movie_id ORDER BY rating DESC, movie_id) FILTER (rating IS NOT NULL) AS best_movie_id
FROM view_links LEFT JOIN view_movie_years USING (movie_id) LEFT JOIN view_movie_ratings USING (movie_id)
GROUP BY ALL
