SELECT change_id, record_id, name_norm, ein_hash, street_norm, city_norm, zip5, source_record_hash,
       make_timestamp(epoch_us(last_modified_ts)) AS last_modified_ts
FROM change__comparable_rows
WHERE usable AND op = 'UPSERT'
