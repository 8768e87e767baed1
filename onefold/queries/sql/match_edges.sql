SELECT * EXCLUDE (version) FROM versioned_edges WHERE version = 'v1'
