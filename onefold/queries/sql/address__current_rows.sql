-- Every address row on its own.
SELECT *, '' AS merchant_name, '' AS tax_id FROM merchant_addresses
