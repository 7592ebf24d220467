WITH judged AS (
    SELECT
        'node' AS kind, coalesce(array_to_string(list_sort(list_distinct(node_labels)), '|'), '') AS name,
        record_no = min(record_no) OVER (PARTITION BY node_id) AS is_stored
    FROM result_bulk_read_nodes
    UNION ALL
    SELECT 'relationship', rel_type, start_id IN (SELECT node_id FROM result_bulk_read_nodes)
        AND end_id IN (SELECT node_id FROM result_bulk_read_nodes)
    FROM result_bulk_read_relationships
)
SELECT
    kind, name, count(*) AS n_read,
    count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_skipped
FROM judged GROUP BY kind, name
