WITH addressed AS (
    SELECT DISTINCT source_system || ':' || source_key AS record_id FROM merchant_addresses
    WHERE source_key IS NOT NULL
), pointers AS (
    SELECT r.record_id, r.platform_sid = r.source_key AS own,
           count(*) FILTER (t.record_id <> r.record_id) AS targets
    FROM comparable_rows r LEFT JOIN comparable_rows t ON t.source_key = r.platform_sid
    WHERE r.platform_sid IS NOT NULL
    GROUP BY 1, 2
)
SELECT record_id, 'SELF_REFERENCE' AS problem, targets FROM pointers WHERE own
UNION ALL
SELECT record_id, 'DANGLING_REFERENCE', targets FROM pointers WHERE NOT own AND targets = 0
UNION ALL
SELECT record_id, 'AMBIGUOUS_REFERENCE', targets FROM pointers WHERE targets > 1
UNION ALL
SELECT record_id, 'ORPHAN_ADDRESS', NULL FROM addressed ANTI JOIN comparable_rows USING (record_id)
UNION ALL
SELECT record_id, 'NO_ADDRESS', NULL FROM comparable_rows ANTI JOIN addressed USING (record_id)
