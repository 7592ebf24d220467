WITH names AS (SELECT node_id, min(name) AS name FROM trade_nodes GROUP BY ALL)
SELECT edge_id, start_id, s.name AS start_name, end_id, e.name AS end_name, since_year, fee, territories
FROM trade_edges LEFT JOIN names s ON s.node_id = start_id LEFT JOIN names e ON e.node_id = end_id
WHERE rel_type = 'LICENSES_TO'
