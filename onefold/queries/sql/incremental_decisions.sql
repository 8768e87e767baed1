WITH sized AS (
    SELECT record_id, a.cluster_id, b.cluster_id AS previous_cluster_id,
           count(*) OVER (PARTITION BY a.cluster_id, b.cluster_id) AS stayed,
           count(*) OVER (PARTITION BY a.cluster_id) AS size_now,
           count(*) OVER (PARTITION BY b.cluster_id) AS size_then
    FROM early__cluster_records b JOIN remaining__cluster_records a USING (record_id)
)
SELECT record_id, cluster_id, previous_cluster_id,
       CASE WHEN stayed = size_now AND stayed = size_then THEN 'UNCHANGED'
            WHEN stayed = size_then THEN 'JOINED'
            WHEN stayed = size_now THEN 'SPLIT'
            ELSE 'BOTH' END AS outcome
FROM sized
