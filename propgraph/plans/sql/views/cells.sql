SELECT 'title_basics' AS table_name, * FROM (SELECT *, 1 AS weight FROM title_basics UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'title_ratings' AS table_name, * FROM (SELECT *, 1 AS weight FROM title_ratings UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'name_basics' AS table_name, * FROM (SELECT *, 1 AS weight FROM name_basics UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
UNION ALL SELECT 'title_principals' AS table_name, * FROM (SELECT *, 1 AS weight FROM title_principals UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
