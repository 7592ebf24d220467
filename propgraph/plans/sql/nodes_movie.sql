SELECT
    t.movie_id AS id, released, end_date, nullif(nullif(is_adult, ''), '\N') = '1' AS is_adult,
    nullif(nullif(primary_title, ''), '\N') AS title, duration, rating::FLOAT AS average_rating, votes AS num_votes
FROM view_titles t LEFT JOIN (FROM view_ratings WHERE is_valid) USING (tconst)
WHERE t.movie_id IS NOT NULL
    AND (released IS NOT NULL OR coalesce(start_year, '') IN ('', '\N'))
    AND (end_date IS NOT NULL OR coalesce(end_year, '') IN ('', '\N'))
    AND (duration IS NOT NULL OR coalesce(runtime_minutes, '') IN ('', '\N'))
