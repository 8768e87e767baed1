SELECT record_a, record_b, tier, rule, weighted_score AS raw_score FROM scored_pairs
