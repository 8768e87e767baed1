SELECT * FROM apply_changes
