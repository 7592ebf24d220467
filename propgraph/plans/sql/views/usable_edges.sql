SELECT start_id AS src, end_id AS dst, rel_type, fee FROM trade_edges
WHERE start_id <> end_id AND start_id IN (FROM view_node_ids) AND end_id IN (FROM view_node_ids)
