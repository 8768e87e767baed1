-- Every merchant row on its own.
SELECT *, '' AS address_1, '' AS city, '' AS state_code, 0 AS zip FROM merchants
