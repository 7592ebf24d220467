SELECT
    start_id, end_id, rel_type, since_year, fee, stake,
    coalesce(replace(replace(replace(
        array_to_string(list_transform(territories, lambda element: coalesce(element::VARCHAR, 'null')), '|'),
        '["', ''), '"]', ''), '"|"', '|'), '') AS territories
FROM trade_edges
