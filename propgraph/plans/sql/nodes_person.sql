SELECT person_id AS id, birth, death, nullif(nullif(primary_name, ''), '\N') AS name
FROM view_names
WHERE person_id IS NOT NULL
    AND (birth IS NOT NULL OR coalesce(birth_year, '') IN ('', '\N'))
    AND (death IS NOT NULL OR coalesce(death_year, '') IN ('', '\N'))
