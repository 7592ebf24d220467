SELECT
    line_no, file_name, line_text, len(fields)::INTEGER AS n_fields,
    nullif(nullif(fields[1], ''), '\N') AS tconst,
    nullif(nullif(fields[2], ''), '\N') AS title_type,
    nullif(nullif(fields[3], ''), '\N') AS primary_title,
    nullif(nullif(fields[4], ''), '\N') AS original_title,
    nullif(nullif(fields[5], ''), '\N') AS is_adult,
    nullif(nullif(fields[6], ''), '\N') AS start_year,
    nullif(nullif(fields[7], ''), '\N') AS end_year,
    nullif(nullif(fields[8], ''), '\N') AS runtime_minutes,
    nullif(nullif(fields[9], ''), '\N') AS genres
FROM (SELECT *, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS fields FROM title_lines)
WHERE fields <> [''] AND fields[1] <> 'tconst'
