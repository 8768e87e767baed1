SELECT record_a, record_b, p.rule, band, weighted_score,
       a.name_norm AS name_a, b.name_norm AS name_b,
       a.street_norm AS street_a, b.street_norm AS street_b, count(*) OVER stratum AS stratum_pairs
FROM scored_pairs p JOIN side_by_side USING (record_a, record_b)
WINDOW stratum AS (PARTITION BY p.rule, band)
QUALIFY rank() OVER (
    stratum ORDER BY md5(concat(record_a, '__', record_b)), record_a, record_b) <= 100
