WITH ends AS (
    SELECT unnest([record_a, record_b]) AS record_id, unnest([record_b, record_a]) AS partner, score
    FROM scored_pairs
    WHERE score IS NOT NULL
), ranked AS (
    SELECT record_id, list(ends ORDER BY score DESC, partner) AS best FROM ends GROUP BY record_id
)
SELECT record_id, best[1].partner AS best_partner, CAST(best[1].score AS DOUBLE) AS best_score,
       best[2].partner AS runner_up, CAST(best[2].score AS DOUBLE) AS runner_up_score,
       CAST(best[1].score - best[2].score AS DOUBLE) AS gap,
       coalesce(best[1].score - best[2].score < 0.05, false) AS ambiguous
FROM ranked
