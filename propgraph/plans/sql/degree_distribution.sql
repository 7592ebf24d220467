WITH loadable AS (
    SELECT person_id, movie_id FROM view_credits
    WHERE person_id IN (FROM view_person_ids) AND movie_id IN (FROM view_movie_ids)
), degrees AS (
    SELECT 'Person' AS label, person_id AS id, count(movie_id) AS degree
    FROM view_person_ids LEFT JOIN loadable USING (person_id) GROUP BY ALL
    UNION ALL SELECT 'Movie', movie_id, count(person_id)
    FROM view_movie_ids LEFT JOIN loadable USING (movie_id) GROUP BY ALL
)
SELECT label, degree, count(*) AS n_nodes, min(id) AS least_id FROM degrees GROUP BY ALL
