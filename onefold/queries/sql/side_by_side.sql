-- The pairs to compare, with both their records.
SELECT p.*, a, b
FROM pairs_to_compare p
JOIN comparable_rows a ON a.record_id = p.record_a
JOIN comparable_rows b ON b.record_id = p.record_b
