WITH owning AS (
    SELECT edge_id, start_id, end_id FROM trade_edges WHERE rel_type = 'OWNS' AND start_id <> end_id
)
SELECT
    to_seller.start_id AS owner_id, deal.start_id AS seller_id, deal.end_id AS buyer_id,
    to_seller.edge_id AS owns_seller_id, to_buyer.edge_id AS owns_buyer_id,
    deal.edge_id AS deal_id, together.edge_id AS coproduction_id
FROM trade_edges AS deal
JOIN owning AS to_seller ON to_seller.end_id = deal.start_id
JOIN owning AS to_buyer ON to_buyer.end_id = deal.end_id AND to_buyer.start_id = to_seller.start_id
LEFT JOIN trade_edges AS together ON together.rel_type = 'CO_PRODUCES_WITH'
    AND least(together.start_id, together.end_id) = least(deal.start_id, deal.end_id)
    AND greatest(together.start_id, together.end_id) = greatest(deal.start_id, deal.end_id)
WHERE deal.rel_type IN ('LICENSES_TO', 'DISTRIBUTES_FOR') AND deal.start_id <> deal.end_id
    AND to_seller.start_id IN (SELECT node_id FROM trade_nodes WHERE list_contains(node_labels, 'Company'))
    AND deal.start_id IN (SELECT node_id FROM trade_nodes) AND deal.end_id IN (SELECT node_id FROM trade_nodes)
    AND NOT EXISTS (FROM owning WHERE owning.start_id = deal.start_id AND owning.end_id = deal.end_id)
    AND NOT EXISTS (FROM owning WHERE owning.start_id = deal.end_id AND owning.end_id = deal.start_id)
