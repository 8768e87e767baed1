SELECT record_id,
       CASE WHEN old_hash IS NULL THEN 'NEW' WHEN new_hash IS NULL THEN 'DELETED' ELSE 'CHANGED' END
           AS change_kind,
       old_hash, new_hash
FROM (
    SELECT record_id, o.source_record_hash AS old_hash, n.source_record_hash AS new_hash
    FROM comparable_rows o FULL JOIN final__comparable_rows n USING (record_id)
    WHERE [o.source_record_hash, o.platform_sid, o.state_code]
          IS DISTINCT FROM [n.source_record_hash, n.platform_sid, n.state_code]
)
