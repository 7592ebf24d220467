WITH counted AS (
    SELECT label_text, count(*) AS n_rows, count(DISTINCT node_id) AS n_ids, [
        {'property': 'active', 'n': count(active)},
        {'property': 'aliases', 'n': count(aliases)},
        {'property': 'award_years', 'n': count(award_years)},
        {'property': 'founded', 'n': count(founded)},
        {'property': 'name', 'n': count(name)},
        {'property': 'notes', 'n': count(notes)},
        {'property': 'score', 'n': count(score)}
    ] AS filled
    FROM view_labelled_nodes GROUP BY ALL
)
SELECT
    label_text, n_rows, n_ids,
    [entry.property FOR entry IN filled IF entry.n > 0] AS used_properties,
    [entry.property FOR entry IN filled IF entry.n = n_rows] AS required_properties
FROM counted
