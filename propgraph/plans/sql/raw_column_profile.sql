WITH frequencies AS (
    SELECT table_name, column_name, cell, sum(weight) AS n, cell NOT IN ('', '\N') AS is_present
    FROM view_cells GROUP BY ALL
)
SELECT
    table_name, column_name, sum(n)::BIGINT AS n_rows,
    sum(if(cell IS NULL, n, 0))::BIGINT AS n_null,
    sum(if(cell = '', n, 0))::BIGINT AS n_empty,
    sum(if(cell = '\N', n, 0))::BIGINT AS n_marker,
    count(*) FILTER (is_present) AS n_distinct,
    (max(length(cell)) FILTER (is_present))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (is_present) AS top_value,
    max(if(is_present, n, 0))::BIGINT AS top_count
FROM frequencies GROUP BY ALL
