SELECT record_a, record_b, name_pct, street_pct, zip_equal, city_equal
FROM compared_pairs
WHERE blocked
