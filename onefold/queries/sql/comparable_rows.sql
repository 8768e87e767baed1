-- Raw rows with all their normalized values.
SELECT *,
       source_system || ':' || source_key AS record_id,
       upper(trim(regexp_replace(merchant_name, '[^A-Za-z0-9 &]', '', 'g'), ' ')) AS name_clean,
       regexp_replace(name_clean, ' +(LLC|INC|CORP|CO|LTD)$', '') AS name_norm,
       nullif(regexp_extract(name_clean, '(LLC|INC|CORP|CO|LTD)$'), '') AS suffix,
       string_split(name_norm, ' ')[1] AS first_word,
       regexp_replace(concat(tax_id), '[^0-9]', '', 'g') AS digits,
       length(digits) = 9 AND digits > '000000001' AS ein_valid,
       if(ein_valid, sha256(digits), NULL) AS ein_hash,
       upper(trim(regexp_replace(address_1, '\bST$', 'STREET'), ' ')) AS street_norm,
       upper(trim(city, ' ')) AS city_norm,
       lpad(CAST(zip AS VARCHAR), 5, '0') AS zip5,
       format('{} {} {} {}', upper(trim(address_1, ' ')), city_norm,
              concat(state_code), concat(zip5)) AS search_text,
       md5(concat(record_id, '|', merchant_name, '|', tax_id, '|', address_1, '|', city, '|', zip5))
           AS source_record_hash
FROM current_rows
