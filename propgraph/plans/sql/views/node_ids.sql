SELECT DISTINCT node_id FROM trade_nodes
