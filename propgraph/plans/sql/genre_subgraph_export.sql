WITH movies AS (
    SELECT movie_id FROM view_movie_genres WHERE genre = 'Documentary'
), kept AS (
    SELECT person_id, movie_id FROM view_credits
    WHERE movie_id IN (FROM movies) AND person_id IN (FROM view_person_ids)
)
SELECT 'Movie' AS label, movie_id AS id, count(person_id) AS degree
FROM movies LEFT JOIN kept USING (movie_id) GROUP BY ALL
UNION ALL SELECT 'Person', person_id, count(*) FROM kept GROUP BY ALL
