SELECT record_id, b.cluster_id AS cluster_before, a.cluster_id AS cluster_after,
       count(*) OVER (PARTITION BY b.cluster_id) AS size_before,
       count(*) OVER (PARTITION BY a.cluster_id) AS size_after
FROM undecided__cluster_records b JOIN cluster_records a USING (record_id)
QUALIFY size_before <> size_after
