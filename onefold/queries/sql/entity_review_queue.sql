WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM cluster_records
), tasks AS (
    SELECT least(a.cluster_id, b.cluster_id) AS cluster_a,
           greatest(a.cluster_id, b.cluster_id) AS cluster_b,
           count(*) AS cases, count(*) FILTER (ein_status = 'CONFLICT') AS conflicts,
           first(case_id ORDER BY score DESC, case_id) AS lead_case_id,
           max(weighted_score) AS best_score, max(a.size + b.size) AS records
    FROM case_lifecycle JOIN scored_pairs USING (record_a, record_b)
    JOIN sized a ON a.record_id = record_a
    JOIN sized b ON b.record_id = record_b
    WHERE status = 'OPEN' AND a.cluster_id <> b.cluster_id
    GROUP BY 1, 2
)
SELECT *, rank() OVER (ORDER BY best_score DESC, cluster_a, cluster_b) AS queue_rank FROM tasks
