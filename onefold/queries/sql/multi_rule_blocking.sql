WITH found AS (
    SELECT a.record_id AS record_a, b.record_id AS record_b,
           CAST(count(*) AS INTEGER) AS key_count, min(key_expression) AS first_key
    FROM record_blocks a JOIN record_blocks b USING (key_expression, block)
    WHERE a.record_id < b.record_id AND length(a.block) > 1
    GROUP BY 1, 2
)
SELECT found.*, rule IS NULL AS is_new
FROM found LEFT JOIN pairs_to_compare USING (record_a, record_b)
