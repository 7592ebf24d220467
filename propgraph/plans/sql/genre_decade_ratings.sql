SELECT
    genre, floor(year / 10)::BIGINT * 10 AS decade, count(*) AS n_movies, count(rating) AS n_rated,
    coalesce(sum(votes), 0)::BIGINT AS total_votes,
    if(sum(votes) > 0, sum(rating * votes) / nullif(sum(votes), 0), NULL) AS weighted_rating
FROM view_movie_genres JOIN view_movie_years USING (movie_id) LEFT JOIN view_movie_ratings USING (movie_id)
WHERE year IS NOT NULL GROUP BY ALL
