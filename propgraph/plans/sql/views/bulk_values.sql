WITH fields AS (
    SELECT record_no, unnest(cells) AS cell, unnest(fields) AS raw FROM view_bulk_records WHERE is_well_formed
), texts AS (
    SELECT *, if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), nullif(raw, '')) AS text FROM fields
), judged AS (
    SELECT *, CASE
        WHEN cell IN (':ID', ':START_ID', ':END_ID')
            THEN CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS BIGINT) END IS NULL
        WHEN coalesce(text, '') = '' THEN cell = ':TYPE'
        WHEN ends_with(cell, ':int')
            THEN CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS INTEGER) END IS NULL
        WHEN ends_with(cell, ':int[]') THEN list_bool_or(list_transform(
            string_split(text, '|'),
            lambda piece: CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN TRY_CAST(piece AS INTEGER) END IS NULL
        ))
        WHEN ends_with(cell, ':float') THEN
            CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(text) AS DOUBLE)) THEN TRY_CAST(trim(text) AS DOUBLE)
            END IS NULL
        ELSE false
    END AS is_bad
    FROM texts
)
SELECT
    record_no,
    bool_or(is_bad) AS is_bad,
    map(list(cell), list(if(ends_with(cell, ':string'), text, nullif(text, '')))) AS field
FROM judged GROUP BY ALL
