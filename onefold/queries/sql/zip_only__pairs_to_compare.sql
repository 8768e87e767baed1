-- The pairs that tier 2 would score if blocks were whole zips.
SELECT a.record_id AS record_a, b.record_id AS record_b, 'T2' AS tier
FROM comparable_rows a JOIN comparable_rows b USING (zip5)
ANTI JOIN exact_pairs e ON e.record_a = a.record_id AND e.record_b = b.record_id
WHERE a.record_id < b.record_id
