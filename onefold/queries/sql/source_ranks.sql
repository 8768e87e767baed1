-- The rank of each source system by version and field.
SELECT version, field, source_system, min(priority) AS source_rank
FROM source_priority
WHERE policy = 'PRIORITY'
GROUP BY ALL
