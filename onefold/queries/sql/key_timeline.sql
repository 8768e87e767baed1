-- Each record's key in every run, with the date of the next run.
SELECT source_system, source_key, golden_key, 1 AS run, effective_from AS run_date,
       DATE '2026-02-01' AS next_date
FROM crosswalk
UNION ALL
SELECT source_system, source_key, golden_key, 2, DATE '2026-02-01', NULL
FROM final__record_keys JOIN final__comparable_rows USING (record_id)
