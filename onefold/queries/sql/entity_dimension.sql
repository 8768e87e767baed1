SELECT * EXCLUDE (cluster_id) RENAME (golden_key AS merchant_golden_key),
       TIMESTAMP '2026-01-01' AS scd_effective_from
FROM golden_records
