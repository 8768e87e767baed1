SELECT a.record_id AS record_a, b.record_id AS record_b, ein_hash,
       min(greatest(a.last_modified_ts, b.last_modified_ts)) AS first_seen
FROM stream_normalize_changes a JOIN stream_normalize_changes b USING (ein_hash)
WHERE a.record_id < b.record_id
  AND abs(epoch_us(a.last_modified_ts) - epoch_us(b.last_modified_ts)) <= 86400000000
GROUP BY ALL
