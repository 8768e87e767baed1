SELECT record_id, source_system, source_key, platform_sid, name_norm, suffix, ein_hash, ein_valid,
       street_norm, city_norm, zip5, search_text, source_record_hash
FROM every__comparable_rows
