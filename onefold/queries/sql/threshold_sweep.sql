WITH eligible AS (
    SELECT score, is_match FROM scored_pairs p LEFT JOIN label_consensus USING (record_a, record_b)
    WHERE p.ein_status <> 'CONFLICT'
)
SELECT CAST(cutoff AS INTEGER) AS cutoff_pct, count(score) AS accepted,
       count(*) FILTER (is_match) AS true_accepted,
       count(*) FILTER (NOT is_match) AS false_accepted,
       true_accepted / nullif(count(is_match), 0) AS match_precision,
       true_accepted / (SELECT nullif(count(*), 0) FROM label_consensus WHERE is_match)
           AS match_recall
FROM range(50, 101) cutoffs(cutoff) LEFT JOIN eligible ON score >= cutoff * 0.01
GROUP BY cutoff
