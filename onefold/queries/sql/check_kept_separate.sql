SELECT record_a, record_b,
       (SELECT cluster_id FROM cluster_records WHERE record_id = record_a) AS cluster_a,
       (SELECT cluster_id FROM cluster_records WHERE record_id = record_b) AS cluster_b
FROM decision_ledger
WHERE decision = 'KEEP_SEPARATE' AND cluster_a = cluster_b
