WITH known AS (
    SELECT DISTINCT person_id, CASE WHEN regexp_full_match(regexp_replace(tconst, 'tt', ''), '[+-]?[0-9]+')
        THEN TRY_CAST(TRY_CAST(regexp_replace(tconst, 'tt', '') AS BIGINT)::HUGEINT + 100000000 AS BIGINT)
    END AS movie_id
    FROM (SELECT person_id, unnest(known_for) AS tconst FROM view_names)
)
SELECT person_id, movie_id, EXISTS (
    FROM view_principals credit WHERE credit.person_id = known.person_id AND credit.movie_id = known.movie_id
) AS credited
FROM known WHERE person_id IS NOT NULL AND movie_id IS NOT NULL
