SELECT * EXCLUDE (file_name, line_text) FROM view_lines
