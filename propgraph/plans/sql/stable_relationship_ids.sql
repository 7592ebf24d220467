-- Without the generated id, whose values are arbitrary.
SELECT
    rel_type, person_id, movie_id,
    row_number() OVER (PARTITION BY rel_type, person_id, movie_id)::INTEGER AS copy_no
FROM view_credits
