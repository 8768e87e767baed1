-- The edges once one steward's decisions are withdrawn.
SELECT record_a, record_b, tier AS origin, rule, weighted_score
FROM scored_pairs
WHERE band = 'AUTO_MATCH' OR (record_a, record_b) IN (
    SELECT (record_a, record_b) FROM decision_ledger
    WHERE decided_by IS DISTINCT FROM 'reviewer_01'
    GROUP BY ALL
    HAVING bool_or(decision = 'MERGE') AND NOT bool_or(decision = 'KEEP_SEPARATE'))
