-- Every merchant row with each of its addresses, repeats included.
SELECT m.*, a.address_1, a.city, a.state_code, a.zip
FROM merchants m LEFT JOIN merchant_addresses a USING (source_system, source_key)
