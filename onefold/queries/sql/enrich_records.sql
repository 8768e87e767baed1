SELECT golden_key AS merchant_golden_key, source_system, source_key, merchant_name, tax_id,
       address_1, city, state_code, zip5
FROM every__comparable_rows JOIN crosswalk USING (source_system, source_key)
