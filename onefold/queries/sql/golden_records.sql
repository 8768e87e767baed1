SELECT printf('ENT-%09d', rank() OVER (ORDER BY cluster_id)) AS golden_key, * EXCLUDE (members)
FROM golden_values
