WITH labels AS (
    SELECT node_id, coalesce(array_to_string(list_sort(list_distinct(flatten(list(label_set)))), '|'), '') AS text
    FROM view_labelled_nodes GROUP BY ALL
)
SELECT
    rel_type, coalesce(s.text, '(missing)') AS start_labels, coalesce(e.text, '(missing)') AS end_labels,
    count(*) AS n_relationships, count(DISTINCT start_id) AS n_starts, count(DISTINCT end_id) AS n_ends
FROM trade_edges LEFT JOIN labels s ON s.node_id = start_id LEFT JOIN labels e ON e.node_id = end_id
GROUP BY ALL
