WITH moves AS (
    SELECT o.golden_key AS old_key, n.golden_key AS new_key, count(*) AS records,
           count(*) OVER (PARTITION BY n.golden_key) > 1 AS merged,
           count(*) OVER (PARTITION BY o.golden_key) > 1 AS divided
    FROM key_timeline o JOIN key_timeline n USING (source_system, source_key)
    WHERE o.run = 1 AND n.run = 2
    GROUP BY o.golden_key, n.golden_key
)
SELECT old_key, new_key, if(merged, if(divided, 'BOTH', 'MERGE'), 'SPLIT') AS event, records,
       old_key NOT IN (SELECT golden_key FROM stable_golden_keys) AS old_key_retired
FROM moves
WHERE merged OR divided
