WITH versions AS (
    SELECT movie_id, rating::FLOAT AS average_rating, votes AS num_votes, false AS is_delete
    FROM view_ratings WHERE is_valid
    UNION ALL BY NAME FROM view_typed_rating_changes
)
SELECT movie_id, average_rating, num_votes, change_id FROM versions
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY movie_id
    ORDER BY changed_at DESC NULLS LAST, change_id DESC, num_votes DESC NULLS LAST, average_rating DESC NULLS LAST
) = 1
