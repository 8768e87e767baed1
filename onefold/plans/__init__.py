"""Jobs that compose operators and write their results to a table store."""
