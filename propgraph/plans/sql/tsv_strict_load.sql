WITH judged AS (
    SELECT file_name, line_no, line_text, CASE
        WHEN CASE WHEN regexp_full_match(regexp_replace(tconst, 'tt', ''), '[+-]?[0-9]+')
            THEN TRY_CAST(TRY_CAST(regexp_replace(tconst, 'tt', '') AS BIGINT)::HUGEINT + 100000000 AS BIGINT)
        END IS NULL THEN 'tconst'
        WHEN NOT (regexp_full_match(start_year, '[+-]?[0-9]+') AND TRY_CAST(start_year AS INTEGER) IS NOT NULL)
            AND start_year IS NOT NULL THEN 'start_year'
        WHEN NOT (regexp_full_match(end_year, '[+-]?[0-9]+') AND TRY_CAST(end_year AS INTEGER) IS NOT NULL)
            AND end_year IS NOT NULL THEN 'end_year'
        WHEN NOT (regexp_full_match(runtime_minutes, '[+-]?[0-9]+') AND TRY_CAST(runtime_minutes AS INTEGER) IS NOT NULL)
            AND runtime_minutes IS NOT NULL THEN 'runtime_minutes'
    END AS offence
    FROM view_lines
)
SELECT
    file_name, count(line_no) AS n_lines, if(count(offence) = 0, n_lines, 0) AS n_loaded,
    min(line_no) FILTER (offence IS NOT NULL) AS bad_line_no,
    arg_min(offence, line_no) FILTER (offence IS NOT NULL) AS bad_column,
    arg_min(line_text, line_no) FILTER (offence IS NOT NULL) AS bad_line
FROM (SELECT DISTINCT file_name FROM title_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
