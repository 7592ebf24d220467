WITH counted AS (
    SELECT 'node' AS kind, label AS owner, count(*) AS n_rows, unnest([
        ('released', 'int', count(released)),
        ('endDate', 'int', count(end_date)),
        ('isAdult', 'boolean', count(is_adult)),
        ('title', 'string', count(title)),
        ('duration', 'int', count(duration)),
        ('averageRating', 'float', count(average_rating)),
        ('numVotes', 'int', count(num_votes)),
        ('birth', 'int', count(birth)),
        ('death', 'int', count(death)),
        ('name', 'string', count(name))
    ]) AS entry
    FROM result_movie_graph_node_scan GROUP BY label
    UNION ALL
    SELECT 'relationship', rel_type, count(*), ('roles', 'string[]', count(roles))
    FROM result_movie_graph_relationship_scan GROUP BY rel_type
)
SELECT kind, owner AS name, entry[1] AS property, entry[2] AS header_type, n_rows, entry[3] AS n_filled
FROM counted WHERE entry[3] > 0
