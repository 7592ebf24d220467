WITH signatures AS (
    SELECT person_id, min((birth, lower(regexp_replace(trim(primary_name, ' '), ' +', ' ', 'g')))) AS signature
    FROM view_names
    WHERE person_id IS NOT NULL AND birth IS NOT NULL AND primary_name <> '\N' AND trim(primary_name, ' ') <> ''
    GROUP BY ALL
), merged AS (
    SELECT person_id, min(person_id) OVER (PARTITION BY signature) AS kept_id FROM signatures
)
SELECT person_id, kept_id, count(tconst) AS n_credits
FROM merged LEFT JOIN view_principals USING (person_id)
WHERE person_id > kept_id GROUP BY ALL
