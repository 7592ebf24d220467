WITH outgoing AS (
    SELECT start_id AS node_id, count(*) AS n FROM (SELECT *, coalesce(territories, []) AS elements FROM trade_edges)
    WHERE len(list_filter(elements, lambda element: NOT regexp_full_match(coalesce(element, ''), '[^|"]+'))) = 0
    GROUP BY ALL
)
SELECT
    node_id, label_set AS node_labels, name, founded, score, active,
    if(len(aliases) > 0, aliases, NULL) AS aliases, if(len(award_years) > 0, award_years, NULL) AS award_years,
    notes, coalesce(n, 0) AS n_outgoing
FROM (SELECT *, flatten([node_labels, aliases, award_years::VARCHAR[]]) AS elements FROM view_labelled_nodes)
LEFT JOIN outgoing USING (node_id)
WHERE len(list_filter(elements, lambda element: NOT regexp_full_match(coalesce(element, ''), '[^|"]+'))) = 0
