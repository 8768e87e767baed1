SELECT source_system, source_key, street_norm, city_norm, zip5, search_text
FROM address__comparable_rows
