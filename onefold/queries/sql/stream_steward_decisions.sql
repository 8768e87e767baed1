SELECT * EXCLUDE (reason) FROM case_lifecycle
