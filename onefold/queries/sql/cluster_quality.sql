WITH sizes AS (
    SELECT cluster_id, count(*) AS members, count(DISTINCT source_system) AS sources,
           count(DISTINCT ein_hash) AS tax_ids
    FROM cluster_members
    GROUP BY cluster_id
)
SELECT cluster_id, members, sources, tax_ids, tax_ids > 1 AS conflicting, count(*) AS edges,
       count(*) FILTER (origin = 'STEWARD') AS steward_edges,
       edges / (members * (members - 1) / 2) AS density, min(weighted_score) AS weakest_score
FROM match_edges JOIN cluster_records ON record_id = record_a JOIN sizes USING (cluster_id)
GROUP BY cluster_id, members, sources, tax_ids
