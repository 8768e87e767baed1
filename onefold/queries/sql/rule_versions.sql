SELECT version, CAST(COLUMNS(* EXCLUDE (version, complete)) AS DOUBLE), complete FROM rule_settings
