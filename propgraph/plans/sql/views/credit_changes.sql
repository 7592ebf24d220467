SELECT
    *,
    CASE WHEN regexp_full_match(regexp_replace(tconst, 'tt', ''), '[+-]?[0-9]+')
        THEN TRY_CAST(TRY_CAST(regexp_replace(tconst, 'tt', '') AS BIGINT)::HUGEINT + 100000000 AS BIGINT)
    END AS movie_id,
    CASE WHEN regexp_full_match(regexp_replace(nconst, 'nm', ''), '[+-]?[0-9]+')
        THEN TRY_CAST(TRY_CAST(regexp_replace(nconst, 'nm', '') AS BIGINT)::HUGEINT + 200000000 AS BIGINT)
    END AS person_id,
    CASE category
        WHEN 'actor' THEN 'ACTED_IN' WHEN 'actress' THEN 'ACTED_IN' WHEN 'self' THEN 'ACTED_IN'
        WHEN 'producer' THEN 'PRODUCED' WHEN 'director' THEN 'DIRECTED' WHEN 'composer' THEN 'COMPOSED'
        WHEN 'editor' THEN 'EDITED' WHEN 'cinematographer' THEN 'CINEMATOGRAPHED' WHEN 'writer' THEN 'WRITTEN'
    END AS rel_type
FROM (SELECT DISTINCT * FROM credit_changes)
