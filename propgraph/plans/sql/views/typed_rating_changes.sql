SELECT DISTINCT
    movie_id, change_id, changed_at, is_delete,
    if(is_delete, NULL, rating)::FLOAT AS average_rating, if(is_delete, NULL, votes) AS num_votes
FROM view_rating_changes
WHERE is_valid OR (is_delete AND movie_id IS NOT NULL)
