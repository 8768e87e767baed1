-- Merchant rows on the staged columns.
SELECT * EXCLUDE (last_modified_ts) FROM merchants
