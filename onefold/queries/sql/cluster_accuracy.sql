SELECT a.source_system AS system_a, b.source_system AS system_b,
       count(*) FILTER (a.cluster_id = b.cluster_id AND is_match) AS true_merged,
       count(*) FILTER (a.cluster_id = b.cluster_id AND NOT is_match) AS false_merged,
       count(*) FILTER (a.cluster_id <> b.cluster_id AND is_match) AS missed,
       count(*) FILTER (a.cluster_id <> b.cluster_id AND NOT is_match) AS true_apart,
       true_merged / nullif(true_merged + false_merged, 0) AS match_precision,
       true_merged / nullif(true_merged + missed, 0) AS match_recall
FROM label_consensus
JOIN cluster_members a ON a.record_id = record_a
JOIN cluster_members b ON b.record_id = record_b
GROUP BY 1, 2
