WITH split AS (
    SELECT record_id,
           regexp_extract_all(
               upper(translate(strip_accents(COLUMNS(['merchant_name', 'address_1'])), '.''’', '')),
               '[\p{L}\p{Nd}]+'),
           MAP {'ST': 'STREET', 'AVE': 'AVENUE', 'RD': 'ROAD', 'BLVD': 'BOULEVARD', 'DR': 'DRIVE',
                'LN': 'LANE', 'PKWY': 'PARKWAY', 'STE': 'SUITE'} AS written_out
    FROM comparable_rows
)
SELECT record_id,
       nullif(regexp_replace(
           array_to_string(merchant_name, ' '),
           '( (LLC|INC|CORP|CO|LTD|LLP|PLLC|INCORPORATED|CORPORATION|COMPANY|LIMITED))+$', ''), '')
           AS name_ext,
       nullif(array_to_string([coalesce(written_out[word], word) FOR word IN address_1], ' '), '')
           AS street_ext
FROM split
