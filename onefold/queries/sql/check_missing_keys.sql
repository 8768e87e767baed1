SELECT source_system, platform_sid, name_norm, ein_hash, source_record_hash
FROM normalize_records
WHERE record_id IS NULL
