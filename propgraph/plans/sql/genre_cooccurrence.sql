WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM view_movie_genres)
SELECT
    a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies,
    count(*) / (min(a.size + b.size) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY ALL
