-- The size and the surviving values of each cluster.
SELECT cluster_id, count(*) AS members,
       first(name_norm ORDER BY coalesce(source_rank, 999), record_id) AS legal_name,
       last(street_norm ORDER BY record_id) AS street,
       last(city_norm ORDER BY record_id) AS city,
       last(zip5 ORDER BY record_id) AS zip5,
       any_value(ein_hash ORDER BY coalesce(source_rank, 999), record_id) AS ein_hash
FROM cluster_members m
LEFT JOIN source_ranks r
    ON r.source_system = m.source_system AND version = 'v1' AND field = 'legal_name'
GROUP BY cluster_id
