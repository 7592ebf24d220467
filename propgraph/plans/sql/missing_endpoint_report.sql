WITH judged AS (
    SELECT
        person_id, movie_id,
        person_id NOT IN (FROM view_person_ids) AS no_person, movie_id NOT IN (FROM view_movie_ids) AS no_movie
    FROM view_credits
)
SELECT 'Person' AS label, person_id AS id, count(*) AS n_credits, count(*) FILTER (no_movie) AS n_both_missing
FROM judged WHERE no_person GROUP BY ALL
UNION ALL SELECT 'Movie', movie_id, count(*), count(*) FILTER (no_person)
FROM judged WHERE no_movie GROUP BY ALL
