WITH sides AS (
    SELECT rel_type, person_id, movie_id, true AS is_before FROM view_credits
    UNION ALL SELECT rel_type, person_id, movie_id, false
    FROM view_credits ANTI JOIN credit_changes USING (tconst, ordering)
    UNION ALL SELECT rel_type, person_id, movie_id, false FROM view_slot_changes WHERE NOT is_delete
)
SELECT
    rel_type, person_id, movie_id,
    count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after
FROM sides WHERE rel_type IS NOT NULL AND person_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY ALL HAVING n_before <> n_after
