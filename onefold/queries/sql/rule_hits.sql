-- Each pair under every rule whose key it shares, tax id conflicts included.
WITH hits AS (
    SELECT a, b, 1 AS precedence, 'hashed_ein' AS rule
    FROM comparable_rows a JOIN comparable_rows b ON a.ein_hash = b.ein_hash
    UNION ALL
    SELECT a, b, 2, 'shared_source_id'
    FROM comparable_rows a JOIN comparable_rows b ON a.platform_sid = b.source_key
    UNION ALL
    SELECT a, b, 2, 'shared_source_id'
    FROM comparable_rows a JOIN comparable_rows b ON a.source_key = b.platform_sid
    UNION ALL
    SELECT a, b, 3, 'name_street_zip'
    FROM comparable_rows a JOIN comparable_rows b USING (name_norm, street_norm, zip5)
    UNION ALL
    SELECT a, b, 4, 'fuzzy_blocked'
    FROM comparable_rows a JOIN comparable_rows b USING (zip5, first_word)
)
SELECT a.record_id AS record_a, b.record_id AS record_b, precedence, rule,
       precedence < 4 AND coalesce(a.ein_hash <> b.ein_hash, false) AS vetoed
FROM hits
WHERE record_a < record_b
