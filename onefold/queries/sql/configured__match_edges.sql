-- The edges of a run with the configured blocks, under version v3.
SELECT * EXCLUDE (version) FROM versioned_edges WHERE version = 'v3' AND rule <> 'fuzzy_blocked'
UNION ALL BY NAME
SELECT record_a, record_b FROM trial_bands
WHERE band = 'AUTO_MATCH' OR band = 'STEWARD_REVIEW' AND concat(record_a, '__', record_b) IN (
    SELECT case_id FROM steward_decisions GROUP BY case_id
    HAVING bool_or(decision = 'MERGE') AND NOT bool_or(decision = 'KEEP_SEPARATE'))
