-- After a backfill, the final run follows the missed one.
SELECT record_id, number,
       greatest(max(number) OVER (), (SELECT max(highest) FROM earlier_keys)) AS highest
FROM midway__cluster_records JOIN midway__carried_keys USING (cluster_id)
