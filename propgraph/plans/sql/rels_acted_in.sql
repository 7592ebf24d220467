-- Without the generated id, whose values are arbitrary.
SELECT person_id, movie_id, rel_type, roles FROM view_credits WHERE rel_type = 'ACTED_IN'
