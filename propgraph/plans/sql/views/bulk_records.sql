SELECT
    *,
    string_split(header_line, ',') AS cells,
    regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields,
    regexp_full_match(record_text || ',', '(("(?:[^"]|"")*"|[^",\r\n]*),)+') AND len(fields) = len(cells) AS is_well_formed
FROM bulk_records LEFT JOIN bulk_headers USING (folder)
