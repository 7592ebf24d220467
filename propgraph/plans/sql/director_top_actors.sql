WITH together AS (
    SELECT d.person_id AS director_id, a.person_id AS actor_id, count(DISTINCT movie_id) AS n_movies
    FROM view_credits d JOIN view_cast a USING (movie_id)
    WHERE d.rel_type = 'DIRECTED' AND d.person_id <> a.person_id GROUP BY ALL
)
SELECT
    director_id, row_number() OVER (PARTITION BY director_id ORDER BY n_movies DESC, actor_id)::INTEGER AS place,
    actor_id, n_movies
FROM together QUALIFY place <= 3
