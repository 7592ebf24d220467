SELECT * FROM view_principals WHERE rel_type IS NOT NULL AND movie_id IS NOT NULL AND person_id IS NOT NULL
