-- The key number of each cluster, given the keys of the run before.
WITH overlap AS (
    SELECT number, cluster_id, count(*) AS kept
    FROM cluster_records JOIN earlier_keys USING (record_id)
    GROUP BY ALL
), offers AS (
    SELECT DISTINCT ON (number) number, cluster_id FROM overlap ORDER BY kept DESC, cluster_id
), claims AS (
    SELECT cluster_id, members, min(number) AS taken, count(number) AS offered
    FROM (SELECT cluster_id, count(*) AS members FROM cluster_records GROUP BY ALL)
    LEFT JOIN offers USING (cluster_id)
    GROUP BY ALL
)
SELECT cluster_id, members, offered,
       coalesce(taken, (SELECT coalesce(max(highest), 0) FROM earlier_keys)
                       + rank() OVER (PARTITION BY offered = 0 ORDER BY cluster_id)) AS number
FROM claims
