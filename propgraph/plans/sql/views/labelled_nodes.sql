SELECT
    *,
    coalesce(list_sort(list_distinct(node_labels)), []) AS label_set,
    coalesce(array_to_string(label_set, '|'), '') AS label_text
FROM trade_nodes
