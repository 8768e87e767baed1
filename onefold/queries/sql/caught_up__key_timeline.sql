-- Each record's key in every run of the backfill, with the date of the next run.
SELECT source_system, source_key, golden_key, 1 AS run, effective_from AS run_date,
       DATE '2026-01-11' AS next_date
FROM crosswalk
UNION ALL
SELECT source_system, source_key, golden_key, 2, DATE '2026-01-11', DATE '2026-02-01'
FROM midway__record_keys JOIN midway__comparable_rows USING (record_id)
UNION ALL
SELECT source_system, source_key, golden_key, 3, DATE '2026-02-01', NULL
FROM caught_up__record_keys JOIN final__comparable_rows USING (record_id)
