-- Each upsert beside every other record of the snapshot that a rule pairs it with.
WITH upserts AS (
    SELECT * FROM change__comparable_rows WHERE usable AND op = 'UPSERT'
), hits AS (
    SELECT a, b, 1 AS precedence FROM upserts a JOIN comparable_rows b ON a.ein_hash = b.ein_hash
    UNION ALL
    SELECT a, b, 2 FROM upserts a JOIN comparable_rows b ON a.platform_sid = b.source_key
    UNION ALL
    SELECT a, b, 2 FROM upserts a JOIN comparable_rows b ON a.source_key = b.platform_sid
    UNION ALL
    SELECT a, b, 3 FROM upserts a JOIN comparable_rows b USING (name_norm, street_norm, zip5)
    UNION ALL
    SELECT a, b, 4 FROM upserts a JOIN comparable_rows b USING (zip5, first_word)
)
SELECT DISTINCT ON (change_id, partner)
       a.change_id AS change_id, b.record_id AS partner, if(precedence < 4, 'T1', 'T2') AS tier,
       ['hashed_ein', 'shared_source_id', 'name_street_zip', 'fuzzy_blocked'][precedence] AS rule,
       a, b
FROM hits
WHERE a.record_id <> b.record_id AND (precedence = 4 OR coalesce(a.ein_hash = b.ein_hash, true))
ORDER BY precedence
