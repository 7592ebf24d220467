WITH lists (column_name, owner_id, elements) AS (
    SELECT 'aliases', node_id, aliases FROM trade_nodes
    UNION ALL SELECT 'award_years', node_id, award_years::VARCHAR[] FROM trade_nodes
    UNION ALL SELECT 'territories', edge_id, territories FROM trade_edges
)
SELECT *, CASE
    WHEN element IS NULL THEN 'null_element' WHEN element = '' THEN 'empty_text'
    WHEN contains(element, '|') THEN 'delimiter' WHEN contains(element, '"') THEN 'quote'
END AS problem
FROM (
    SELECT column_name, owner_id, generate_subscripts(elements, 1)::INTEGER AS position, unnest(elements) AS element
    FROM lists
)
WHERE problem IS NOT NULL
