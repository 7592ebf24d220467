WITH labels AS (
    SELECT person_id, 'Person' AS label FROM view_person_ids
    UNION SELECT person_id, if(rel_type = 'ACTED_IN', 'Actor', upper(category[1]) || category[2:])
    FROM view_credits SEMI JOIN view_person_ids USING (person_id)
)
SELECT
    person_id,
    string_agg(label, '|' ORDER BY label) AS label_text,
    string_agg(label, '_' ORDER BY label) AS folder_name
FROM labels GROUP BY ALL
