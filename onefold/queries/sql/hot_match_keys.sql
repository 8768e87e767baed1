WITH keyed AS (
    SELECT name_norm, unnest(['tax_id', 'block', 'address']) AS kind,
           unnest([nullif(digits, ''), zip5 || '|' || first_word, zip5 || '|' || street_norm])
               AS key_value
    FROM comparable_rows
)
SELECT kind, key_value, count(*) AS records, count(DISTINCT name_norm) AS distinct_names,
       records * (records - 1) // 2 AS pairs
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY kind, key_value
HAVING records >= 10
