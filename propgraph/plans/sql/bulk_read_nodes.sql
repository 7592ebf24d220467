SELECT
    record_no, field[':ID']::BIGINT AS node_id, string_split(field[':LABEL'], '|') AS node_labels,
    field['name:string'] AS name, field['year:int']::INTEGER AS year, trim(field['prize:float'])::DOUBLE AS prize,
    lower(field['televised:boolean']) = 'true' AS televised,
    string_split(field['sponsors:string[]'], '|') AS sponsors,
    string_split(field['editions:int[]'], '|')::INTEGER[] AS editions
FROM view_bulk_values WHERE NOT is_bad AND field[':ID'] IS NOT NULL
