SELECT * FROM final__cluster_records
