WITH states AS (
    SELECT record_id, change_id, last_modified_ts,
           if(op = 'UPSERT', [source_record_hash, platform_sid, state_code], NULL) AS state
    FROM change__comparable_rows
    WHERE usable
    UNION ALL
    SELECT record_id, NULL, NULL, [source_record_hash, platform_sid, state_code]
    FROM comparable_rows
), steps AS (
    SELECT *, lag(state) OVER (PARTITION BY record_id
                               ORDER BY last_modified_ts NULLS FIRST, change_id) AS earlier
    FROM states
)
SELECT change_id, record_id,
       CASE WHEN earlier IS NULL THEN 'NEW' WHEN state IS NULL THEN 'DELETED' ELSE 'CHANGED' END
           AS change_kind,
       make_timestamp(epoch_us(last_modified_ts)) AS last_modified_ts
FROM steps
WHERE change_id IS NOT NULL AND state IS DISTINCT FROM earlier
