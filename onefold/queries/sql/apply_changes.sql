-- The newest version of each record, unless that is a delete.
WITH versions AS (
    SELECT * FROM change__current_rows WHERE usable
    UNION ALL BY NAME
    SELECT *, 'UPSERT' AS op FROM current_rows
), newest AS (
    SELECT DISTINCT ON (source_system, source_key) * FROM versions
    ORDER BY last_modified_ts DESC, change_id DESC
)
SELECT source_system, source_key, merchant_name, tax_id, platform_sid,
       address_1, city, state_code, zip, change_id
FROM newest
WHERE op = 'UPSERT'
