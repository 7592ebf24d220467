SELECT tconst, ordering, nconst, category, characters, change_id FROM view_slot_changes WHERE NOT is_delete
UNION ALL SELECT tconst, ordering, nconst, category, characters, NULL
FROM title_principals ANTI JOIN credit_changes USING (tconst, ordering)
