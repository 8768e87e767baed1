-- The block of each record under each usable key.
WITH known AS (
    SELECT record_id,
           MAP {'ein_hash': ein_hash, 'zip5': zip5, 'name_norm': name_norm,
                'street_norm': street_norm, 'city_norm': city_norm,
                'first_token(name_norm)': first_word} AS term_values
    FROM comparable_rows
), blocks AS (
    SELECT record_id, key_expression, [term_values[term] FOR term IN terms] AS block
    FROM known CROSS JOIN usable_keys
)
SELECT * FROM blocks WHERE list_count(block) = length(block)
