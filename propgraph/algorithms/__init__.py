"""Graph algorithms implemented as joins and aggregations.

``nodes`` is a table of distinct ``node_id`` values and ``arcs`` a table of distinct ``src`` and ``dst``
pairs with no self-loops. An undirected graph has every arc in both directions. Messages to a hub are
always pre-aggregated before the shuffle, and a hub's neighbours are never collected in a single task.
"""
