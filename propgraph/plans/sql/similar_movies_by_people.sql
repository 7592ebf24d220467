WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM view_links)
SELECT
    a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_shared,
    count(*) / (min(a.size + b.size) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.person_id = b.person_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING n_shared >= 3 AND jaccard >= 0.5
