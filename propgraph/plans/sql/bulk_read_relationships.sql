SELECT
    record_no, field[':START_ID']::BIGINT AS start_id, field[':END_ID']::BIGINT AS end_id,
    field[':TYPE'] AS rel_type, field['year:int']::INTEGER AS year, lower(field['won:boolean']) = 'true' AS won,
    trim(field['score:float'])::DOUBLE AS score, string_split(field['works:string[]'], '|') AS works
FROM view_bulk_values
WHERE NOT is_bad AND field[':START_ID'] || field[':END_ID'] || field[':TYPE'] IS NOT NULL
