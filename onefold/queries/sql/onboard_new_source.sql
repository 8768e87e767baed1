SELECT record_id, m.cluster_id,
       count(DISTINCT known.cluster_id) OVER (PARTITION BY m.cluster_id) AS earlier_clusters,
       ['NEW', 'JOINED', 'BRIDGED'][least(earlier_clusters, 2) + 1] AS outcome
FROM cluster_members m LEFT JOIN known__cluster_records known USING (record_id)
QUALIFY source_system = 'ASSET'
