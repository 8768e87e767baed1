-- The records after the whole feed, with the time of their last change.
WITH made AS (SELECT DISTINCT change_id, last_modified_ts FROM merchant_changes)
SELECT a.*, coalesce(last_modified_ts, c.record_ts) AS record_ts,
       coalesce(last_modified_ts, c.address_ts) AS address_ts
FROM apply_changes a
LEFT JOIN made USING (change_id)
LEFT JOIN current_rows c USING (source_system, source_key)
