SELECT
    node_id, label_text, name, founded, score, active,
    coalesce(replace(replace(replace(
        array_to_string(list_transform(aliases, lambda element: coalesce(element::VARCHAR, 'null')), '|'),
        '["', ''), '"]', ''), '"|"', '|'), '') AS aliases,
    coalesce(replace(replace(replace(
        array_to_string(list_transform(award_years, lambda element: coalesce(element::VARCHAR, 'null')), '|'),
        '["', ''), '"]', ''), '"|"', '|'), '') AS award_years,
    notes
FROM view_labelled_nodes
