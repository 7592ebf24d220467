SELECT
    start_id, end_id, rel_type, min(edge_id) AS edge_id, count(*) AS n_merged, min(since_year) AS since_year,
    sum(fee)::BIGINT AS total_fee, list_sort(list_distinct(flatten(list(territories)))) AS territories
FROM trade_edges GROUP BY ALL
