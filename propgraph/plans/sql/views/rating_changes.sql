SELECT
    *,
    CASE WHEN regexp_full_match(regexp_replace(tconst, 'tt', ''), '[+-]?[0-9]+')
        THEN TRY_CAST(TRY_CAST(regexp_replace(tconst, 'tt', '') AS BIGINT)::HUGEINT + 100000000 AS BIGINT)
    END AS movie_id,
    CASE WHEN regexp_full_match(average_rating, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(trim(average_rating) AS DOUBLE)) THEN TRY_CAST(trim(average_rating) AS DOUBLE)
    END AS rating,
    CASE WHEN regexp_full_match(num_votes, '[+-]?[0-9]+') THEN TRY_CAST(num_votes AS INTEGER) END AS votes,
    movie_id IS NOT NULL
        AND (TRY_CAST(rating AS FLOAT) IS NOT NULL OR coalesce(average_rating, '') IN ('', '\N'))
        AND (votes IS NOT NULL OR coalesce(num_votes, '') IN ('', '\N')) AS is_valid
FROM rating_changes
