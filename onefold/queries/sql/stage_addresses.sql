-- Address rows on the staged columns.
SELECT * EXCLUDE (zip, last_modified_ts), lpad(CAST(zip AS VARCHAR), 5, '0') AS zip5
FROM merchant_addresses
