SELECT person_id, movie_id, list_sort(list(DISTINCT rel_type)) AS rel_types, count(*) AS n_relationships
FROM view_credits GROUP BY ALL HAVING len(rel_types) > 1
