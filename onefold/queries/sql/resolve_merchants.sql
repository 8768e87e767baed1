SELECT source_system, source_key, cluster_id, g.* EXCLUDE (cluster_id)
FROM cluster_members JOIN golden_records g USING (cluster_id)
