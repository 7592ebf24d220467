WITH ranked AS (
    SELECT *, CASE
        WHEN coalesce(cell, '') = '' THEN NULL
        WHEN CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS INTEGER) END IS NOT NULL THEN 1
        WHEN CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN TRY_CAST(cell AS BIGINT) END IS NOT NULL THEN 2
        WHEN CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(cell) AS DOUBLE)) THEN TRY_CAST(trim(cell) AS DOUBLE)
        END IS NOT NULL THEN 3
        ELSE 4
    END AS width
    FROM view_cells
)
SELECT
    table_name, column_name,
    ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
    ['int', 'bigint', 'double', 'string'][coalesce(max(width) FILTER (cell <> '\N'), 4)] AS type_without_marker
FROM ranked GROUP BY ALL
