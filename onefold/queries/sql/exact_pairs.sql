SELECT record_a, record_b, tier, rule, CAST(1 AS DOUBLE) AS raw_score
FROM pairs_to_compare
WHERE tier = 'T1'
