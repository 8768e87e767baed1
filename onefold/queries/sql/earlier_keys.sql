-- The key number of each record in the run before, with the highest number issued by then.
SELECT record_id, dense_rank() OVER (ORDER BY cluster_id) AS number,
       count(DISTINCT cluster_id) OVER () AS highest
FROM cluster_records
