WITH candidates AS (
    SELECT a.dst AS src, b.dst AS dst, count(*) AS n_common
    FROM view_costars a JOIN view_costars b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY ALL HAVING n_common >= 2
)
SELECT
    src AS person_id, row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst)::INTEGER AS place,
    dst AS suggested_id, n_common
FROM candidates ANTI JOIN view_costars USING (src, dst)
QUALIFY place <= 5
