SELECT DISTINCT a.person_id AS src, b.person_id AS dst
FROM view_cast a JOIN view_cast b ON a.movie_id = b.movie_id AND a.person_id <> b.person_id
