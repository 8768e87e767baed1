WITH runs AS (
    SELECT 1 AS run_id, TIMESTAMP '2026-01-01' AS scored_at, * FROM scored_pairs
    UNION ALL
    SELECT 2, TIMESTAMP '2026-02-01', * FROM final__scored_pairs
)
SELECT run_id, record_a, record_b, tier, rule,
       CASE WHEN tier = 'T2' THEN COLUMNS('_pct$|_equal$') END,
       weighted_score, ein_status, band, version AS rule_version, scored_at
FROM runs
