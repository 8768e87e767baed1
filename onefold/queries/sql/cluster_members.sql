-- The records with their cluster.
SELECT * FROM comparable_rows JOIN cluster_records USING (record_id)
