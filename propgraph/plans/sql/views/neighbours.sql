SELECT src, dst FROM view_arcs UNION SELECT dst, src FROM view_arcs
