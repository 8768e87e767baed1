-- The carried golden key of each record.
SELECT record_id, golden_key FROM cluster_records JOIN keyed_clusters USING (cluster_id)
