-- The raw values of each record: its latest row and its latest address.
WITH latest_record AS (
    SELECT DISTINCT ON (source_system, source_key) * RENAME (last_modified_ts AS record_ts)
    FROM merchants
    WHERE source_key IS NOT NULL
    ORDER BY record_ts DESC, merchant_name DESC, tax_id DESC, platform_sid DESC
), latest_address AS (
    SELECT DISTINCT ON (source_system, source_key) * RENAME (last_modified_ts AS address_ts)
    FROM merchant_addresses
    ORDER BY address_ts DESC, address_1 DESC, city DESC, state_code DESC, zip DESC
)
SELECT * FROM latest_record LEFT JOIN latest_address USING (source_system, source_key)
