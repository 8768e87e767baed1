WITH best AS (
    SELECT DISTINCT ON (record_id) * FROM match_arcs
    ORDER BY origin = 'STEWARD', origin, weighted_score DESC, partner
)
SELECT c.record_id, cluster_id, coalesce(origin, 'seed') AS origin, rule, partner AS linked_to,
       weighted_score
FROM cluster_records c LEFT JOIN best ON best.record_id = nullif(c.record_id, cluster_id)
