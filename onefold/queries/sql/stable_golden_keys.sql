SELECT * FROM final__keyed_clusters
