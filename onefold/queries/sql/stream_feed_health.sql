SELECT source_system, date_trunc('hour', make_timestamp(epoch_us(last_modified_ts))) AS hour_start,
       CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS changes,
       count(*) FILTER (usable AND op = 'UPSERT') AS upserts,
       count(*) FILTER (usable AND op = 'DELETE') AS deletes,
       count(*) FILTER (NOT usable) AS rejected,
       count(*) FILTER (usable AND op = 'UPSERT' AND NOT ein_valid) AS invalid_ids,
       count(*) FILTER (epoch_us(received_ts) - epoch_us(last_modified_ts) > 3600000000)
           AS late_changes
FROM change__comparable_rows
JOIN (SELECT change_id, count(*) AS copies FROM merchant_changes GROUP BY ALL) USING (change_id)
GROUP BY 1, 2
