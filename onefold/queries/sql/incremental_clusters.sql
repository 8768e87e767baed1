SELECT record_id, n.cluster_id, o.cluster_id AS previous_cluster_id
FROM final__cluster_records n LEFT JOIN cluster_records o USING (record_id)
