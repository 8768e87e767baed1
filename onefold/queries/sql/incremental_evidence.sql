SELECT record_a, record_b, tier, rule, weighted_score, ein_status, band,
       if(record_a IN (SELECT record_id FROM detect_changed_records)
          OR record_b IN (SELECT record_id FROM detect_changed_records),
          TIMESTAMP '2026-02-01', TIMESTAMP '2026-01-01') AS scored_at
FROM final__scored_pairs
