SELECT
    *,
    CASE WHEN regexp_full_match(regexp_replace(nconst, 'nm', ''), '[+-]?[0-9]+')
        THEN TRY_CAST(TRY_CAST(regexp_replace(nconst, 'nm', '') AS BIGINT)::HUGEINT + 200000000 AS BIGINT)
    END AS person_id,
    CASE WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN TRY_CAST(birth_year AS INTEGER) END AS birth,
    CASE WHEN regexp_full_match(death_year, '[+-]?[0-9]+') THEN TRY_CAST(death_year AS INTEGER) END AS death,
    CASE WHEN known_for_titles IN ('', '\N') THEN NULL WHEN rtrim(known_for_titles, ',') = '' THEN [] ELSE list_transform(
        list_filter(string_split(rtrim(known_for_titles, ','), ','), lambda piece: piece <> '\N'),
        lambda piece: regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) END AS known_for
FROM name_basics
