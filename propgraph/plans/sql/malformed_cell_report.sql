WITH unparsed (table_name, column_name, row_key, raw, sort) AS (
    SELECT 'title_basics', 'tconst', tconst, tconst, 'key'
        FROM view_titles WHERE movie_id IS NULL
    UNION ALL SELECT 'title_basics', 'start_year', tconst, start_year, 'int'
        FROM view_titles WHERE released IS NULL
    UNION ALL SELECT 'title_basics', 'end_year', tconst, end_year, 'int'
        FROM view_titles WHERE end_date IS NULL
    UNION ALL SELECT 'title_basics', 'runtime_minutes', tconst, runtime_minutes, 'int'
        FROM view_titles WHERE duration IS NULL
    UNION ALL SELECT 'title_ratings', 'tconst', tconst, tconst, 'key'
        FROM view_ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'title_ratings', 'average_rating', tconst, average_rating, 'float'
        FROM view_ratings WHERE TRY_CAST(rating AS FLOAT) IS NULL
    UNION ALL SELECT 'title_ratings', 'num_votes', tconst, num_votes, 'int'
        FROM view_ratings WHERE votes IS NULL
    UNION ALL SELECT 'name_basics', 'nconst', nconst, nconst, 'key'
        FROM view_names WHERE person_id IS NULL
    UNION ALL SELECT 'name_basics', 'birth_year', nconst, birth_year, 'int'
        FROM view_names WHERE birth IS NULL
    UNION ALL SELECT 'name_basics', 'death_year', nconst, death_year, 'int'
        FROM view_names WHERE death IS NULL
    UNION ALL SELECT 'title_principals', 'tconst', tconst, tconst, 'key'
        FROM view_principals WHERE movie_id IS NULL
    UNION ALL SELECT 'title_principals', 'nconst', tconst, nconst, 'key'
        FROM view_principals WHERE person_id IS NULL
)
SELECT
    table_name, column_name, row_key, coalesce(raw, '') AS cell,
    if(coalesce(raw, '') IN ('', '\N'), 'missing_', 'bad_') || sort AS reason, count(*) AS n_rows
FROM unparsed WHERE sort = 'key' OR raw NOT IN ('', '\N')
GROUP BY ALL
