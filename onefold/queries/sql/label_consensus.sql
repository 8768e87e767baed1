SELECT * EXCLUDE (a, b),
       md5(concat(record_a, '__', record_b))[1] IN ('0', '1', '2', '3') AS held_out
FROM judged__compared_pairs
