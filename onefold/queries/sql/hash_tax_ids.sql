SELECT source_system, source_key, ein_valid, ein_hash FROM merchant__comparable_rows
