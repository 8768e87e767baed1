WITH sizes AS (
    SELECT key_expression, count(*) AS n FROM record_blocks GROUP BY key_expression, block
)
SELECT key_expression, CAST(coalesce(sum(n), 0) AS BIGINT) AS keyed_records, count(n) AS blocks,
       coalesce(max(n), 0) AS largest_block,
       CAST(coalesce(sum(n * (n - 1) // 2), 0) AS BIGINT) AS pairs
FROM usable_keys LEFT JOIN sizes USING (key_expression)
GROUP BY key_expression
