SELECT record_id, source_system, source_key, platform_sid, name_norm, ein_hash, street_norm,
       city_norm, zip5, search_text, source_record_hash,
       make_timestamp(epoch_us(record_ts)) AS record_ts,
       make_timestamp(epoch_us(address_ts)) AS address_ts
FROM comparable_rows
