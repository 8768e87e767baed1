-- The blocking keys that consist of known terms.
SELECT DISTINCT key_expression, string_split(key_expression, ' + ') AS terms
FROM blocking_rules
WHERE list_has_all(
    ['ein_hash', 'zip5', 'name_norm', 'street_norm', 'city_norm', 'first_token(name_norm)'], terms)
