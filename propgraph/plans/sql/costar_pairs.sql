SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS n_movies
FROM view_cast a JOIN view_cast b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
GROUP BY ALL
