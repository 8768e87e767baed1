-- The records after the changes that had arrived when the missed run was due.
WITH versions AS (
    SELECT * FROM change__current_rows
    WHERE usable AND received_ts < TIMESTAMPTZ '2026-01-11 00:00:00+00'
    UNION ALL BY NAME
    SELECT *, 'UPSERT' AS op FROM current_rows
), newest AS (
    SELECT DISTINCT ON (source_system, source_key) * FROM versions
    ORDER BY last_modified_ts DESC, change_id DESC
)
SELECT * FROM newest WHERE op = 'UPSERT'
