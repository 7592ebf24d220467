WITH RECURSIVE owning AS (
    SELECT DISTINCT src, dst FROM view_usable_edges WHERE rel_type = 'OWNS'
), chains (src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM owning
    UNION ALL (
        SELECT DISTINCT chains.src, owning.dst, chains.hops + 1
        FROM chains JOIN owning ON chains.dst = owning.src AND chains.src <> owning.dst
        ANTI JOIN recurring.chains known ON known.src = chains.src AND known.dst = owning.dst
    )
)
SELECT there.src AS owner_id, there.dst AS owned_id, there.hops, back.src IS NOT NULL AS mutual
FROM chains there LEFT JOIN chains back ON back.src = there.dst AND back.dst = there.src
