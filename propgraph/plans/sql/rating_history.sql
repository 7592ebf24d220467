WITH settled AS (
    SELECT *, (is_delete, average_rating, num_votes) AS state FROM view_typed_rating_changes
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY change_id DESC) = 1
), effective AS (
    SELECT * FROM settled QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_id ORDER BY changed_at)
)
SELECT
    movie_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY movie_id ORDER BY changed_at) AS valid_to,
    average_rating, num_votes
FROM effective QUALIFY NOT is_delete
