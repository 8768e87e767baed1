SELECT case_id, decision, decided_by, decided_at,
       CASE WHEN case_id IS NULL OR one = '' OR other = '' OR one = other THEN 'MALFORMED'
            WHEN one NOT IN (SELECT record_id FROM comparable_rows)
              OR other NOT IN (SELECT record_id FROM comparable_rows) THEN 'UNKNOWN_RECORD'
            WHEN one > other THEN 'REVERSED'
            ELSE coalesce(band, 'NOT_COMPARED') END AS reason
FROM cut_decisions
ANTI JOIN review_cases USING (case_id)
LEFT JOIN scored_pairs ON record_a = one AND record_b = other
