SELECT 'node' AS kind, unnest(['Movie', 'Genre', 'Person']) AS name
UNION ALL SELECT 'relationship', unnest([
    'IN_GENRE', 'ACTED_IN', 'PRODUCED', 'DIRECTED', 'COMPOSED', 'EDITED', 'CINEMATOGRAPHED', 'WRITTEN'
])
