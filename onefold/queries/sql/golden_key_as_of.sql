WITH dated AS (
    SELECT *, CAST(make_timestamp(epoch_us(last_modified_ts)) AS DATE) AS day
    FROM change__comparable_rows
    WHERE usable
)
SELECT change_id, record_id,
       max(golden_key) FILTER (effective_from <= day AND day < coalesce(effective_to, 'infinity'))
           AS key_then,
       max(golden_key) FILTER (active = 'Y') AS key_now
FROM dated LEFT JOIN backfill_runs USING (source_system, source_key)
GROUP BY change_id, record_id
