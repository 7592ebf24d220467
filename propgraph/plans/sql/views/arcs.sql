SELECT DISTINCT src, dst FROM view_usable_edges
