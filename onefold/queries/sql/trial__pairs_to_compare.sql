-- The pairs of the configured blocks that no exact rule settles.
SELECT record_a, record_b, true AS blocked
FROM multi_rule_blocking ANTI JOIN exact_pairs USING (record_a, record_b)
