SELECT * FROM trade_edges WHERE start_id IN (FROM view_node_ids) AND end_id IN (FROM view_node_ids)
