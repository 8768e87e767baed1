WITH covered AS (
    SELECT a.key_expression, is_match
    FROM label_consensus
    JOIN record_blocks a ON a.record_id = record_a
    SEMI JOIN record_blocks b
        ON b.record_id = record_b AND b.key_expression = a.key_expression AND b.block = a.block
    UNION ALL
    SELECT 'current', is_match FROM label_consensus JOIN pairs_to_compare USING (record_a, record_b)
    UNION ALL
    SELECT key_expression, NULL FROM usable_keys
    UNION ALL
    SELECT 'current', NULL
), total AS (
    SELECT count(*) AS matches FROM label_consensus WHERE is_match
)
SELECT key_expression, count(*) FILTER (is_match) AS true_covered,
       matches - true_covered AS true_missed, count(*) FILTER (NOT is_match) AS false_covered,
       true_covered / nullif(matches, 0) AS recall
FROM covered, total
GROUP BY key_expression, matches
