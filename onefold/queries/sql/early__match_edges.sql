-- The edges under the decisions taken before October 2025.
SELECT record_a, record_b, tier AS origin, rule, weighted_score
FROM scored_pairs
WHERE band = 'AUTO_MATCH' OR (record_a, record_b) IN (
    SELECT (record_a, record_b) FROM decision_ledger
    WHERE (decided_at >= DATE '2025-10-01') IS NOT TRUE
    GROUP BY ALL
    HAVING bool_or(decision = 'MERGE') AND NOT bool_or(decision = 'KEEP_SEPARATE'))
