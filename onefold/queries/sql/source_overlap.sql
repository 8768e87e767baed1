WITH held AS (
    SELECT cluster_id, source_system, count(*) AS n FROM cluster_members GROUP BY ALL
), systems AS (
    SELECT source_system, count(*) AS entities FROM held GROUP BY ALL
), shared AS (
    SELECT x.source_system AS one, y.source_system AS other, if(one = other, x.n, x.n + y.n) AS n
    FROM held x JOIN held y USING (cluster_id)
    WHERE one <> other OR x.n > 1
)
SELECT a.source_system AS system_a, b.source_system AS system_b,
       a.entities AS entities_a, b.entities AS entities_b,
       count(n) AS shared_entities, CAST(coalesce(sum(n), 0) AS BIGINT) AS shared_records
FROM systems a JOIN systems b ON a.source_system <= b.source_system
LEFT JOIN shared ON one = a.source_system AND other = b.source_system
GROUP BY ALL
