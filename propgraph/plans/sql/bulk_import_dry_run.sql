SELECT * FROM (
    WITH holders AS (SELECT node_id, min(record_no) AS first_no FROM result_bulk_read_nodes GROUP BY ALL)
    SELECT record_no, folder, file_name, CASE
        WHEN header_line IS NULL THEN 'no_header'
        WHEN NOT is_well_formed THEN 'bad_record'
        WHEN is_bad THEN 'bad_value'
        WHEN list_contains(cells, ':ID') THEN if(record_no IN (SELECT first_no FROM holders), NULL, 'duplicate_node')
        WHEN (TRY_CAST(field[':START_ID'] AS BIGINT) IN (SELECT node_id FROM holders)
            AND TRY_CAST(field[':END_ID'] AS BIGINT) IN (SELECT node_id FROM holders)) IS NOT TRUE THEN 'missing_node'
    END AS reason
    FROM view_bulk_records LEFT JOIN view_bulk_values USING (record_no)
) WHERE reason IS NOT NULL
