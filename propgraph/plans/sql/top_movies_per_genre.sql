SELECT
    genre, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, votes DESC, movie_id)::INTEGER AS place,
    movie_id, rating::FLOAT AS average_rating, votes AS num_votes
FROM view_movie_genres JOIN view_movie_ratings USING (movie_id)
WHERE votes >= 100 QUALIFY place <= 10
