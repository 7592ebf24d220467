WITH tagged AS (
    SELECT true AS is_old, nullif(nullif(COLUMNS(*), ''), '\N') AS '\0' FROM title_basics
    UNION ALL SELECT false, * EXCLUDE (line_no, n_fields) FROM result_tsv_scan
), compared AS (
    SELECT tconst, bool_and(is_old) AS only_old, NOT bool_or(is_old) AS only_new, list_filter([
        if(list_sort(list(DISTINCT title_type) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT title_type) FILTER (NOT is_old)), 'title_type', NULL),
        if(list_sort(list(DISTINCT primary_title) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT primary_title) FILTER (NOT is_old)), 'primary_title', NULL),
        if(list_sort(list(DISTINCT original_title) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT original_title) FILTER (NOT is_old)), 'original_title', NULL),
        if(list_sort(list(DISTINCT is_adult) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT is_adult) FILTER (NOT is_old)), 'is_adult', NULL),
        if(list_sort(list(DISTINCT start_year) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT start_year) FILTER (NOT is_old)), 'start_year', NULL),
        if(list_sort(list(DISTINCT end_year) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT end_year) FILTER (NOT is_old)), 'end_year', NULL),
        if(list_sort(list(DISTINCT runtime_minutes) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT runtime_minutes) FILTER (NOT is_old)), 'runtime_minutes', NULL),
        if(list_sort(list(DISTINCT genres) FILTER (is_old))
            IS DISTINCT FROM list_sort(list(DISTINCT genres) FILTER (NOT is_old)), 'genres', NULL)
    ], lambda name: name IS NOT NULL) AS differing
    FROM tagged WHERE tconst IS NOT NULL GROUP BY tconst
)
SELECT
    tconst, CASE WHEN only_old THEN 'removed' WHEN only_new THEN 'added' ELSE 'changed' END AS change,
    if(change = 'changed', differing, []) AS changed_columns
FROM compared WHERE len(differing) > 0
