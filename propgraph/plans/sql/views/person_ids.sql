SELECT DISTINCT person_id FROM view_names WHERE person_id IS NOT NULL
