WITH numbers AS (SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS number FROM view_node_ids)
SELECT edge_id, s.number AS start_no, e.number AS end_no, rel_type
FROM trade_edges LEFT JOIN numbers s ON s.node_id = start_id LEFT JOIN numbers e ON e.node_id = end_id
