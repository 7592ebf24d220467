SELECT * EXCLUDE (node_labels, label_set, label_text)
FROM view_labelled_nodes WHERE label_set = ['Company', 'Studio']
