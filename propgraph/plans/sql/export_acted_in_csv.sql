SELECT
    person_id AS start_id, movie_id AS end_id,
    coalesce(replace(replace(replace(
        array_to_string(list_transform(roles, lambda element: coalesce(element::VARCHAR, 'null')), '|'),
        '["', ''), '"]', ''), '"|"', '|'), '') AS roles,
    rel_type
FROM view_credits WHERE rel_type = 'ACTED_IN'
