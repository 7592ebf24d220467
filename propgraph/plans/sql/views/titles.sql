SELECT
    *,
    CASE WHEN regexp_full_match(regexp_replace(tconst, 'tt', ''), '[+-]?[0-9]+')
        THEN TRY_CAST(TRY_CAST(regexp_replace(tconst, 'tt', '') AS BIGINT)::HUGEINT + 100000000 AS BIGINT)
    END AS movie_id,
    CASE WHEN regexp_full_match(start_year, '[+-]?[0-9]+') THEN TRY_CAST(start_year AS INTEGER) END AS released,
    CASE WHEN regexp_full_match(end_year, '[+-]?[0-9]+') THEN TRY_CAST(end_year AS INTEGER) END AS end_date,
    CASE WHEN regexp_full_match(runtime_minutes, '[+-]?[0-9]+') THEN TRY_CAST(runtime_minutes AS INTEGER) END AS duration,
    CASE WHEN genres IN ('', '\N') THEN NULL WHEN rtrim(genres, ',') = '' THEN [] ELSE list_transform(
        list_filter(string_split(rtrim(genres, ','), ','), lambda piece: piece <> '\N'),
        lambda piece: regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) END AS genre_list
FROM title_basics
