SELECT source_system, source_key, merchant_name, name_norm, suffix FROM merchant__comparable_rows
