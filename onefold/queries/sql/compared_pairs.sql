-- Field similarities. DuckDB compares bytes, so each street's characters are first mapped to ASCII.
WITH lettered AS (
    SELECT *,
           array_to_string(list_distinct(string_split(a.street_norm || b.street_norm, '')), '')
               AS letters,
           array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS ascii
    FROM side_by_side
)
SELECT * EXCLUDE (letters, ascii),
       CAST(floor(100 * jaro_winkler_similarity(a.name_norm, b.name_norm) + 1e-9) AS INTEGER)
           AS name_pct,
       CAST(floor(100 * jaro_winkler_similarity(translate(a.street_norm, letters, ascii),
                                                translate(b.street_norm, letters, ascii)) + 1e-9)
            AS INTEGER) AS street_pct,
       if(a.zip5 = b.zip5, 1, 0) AS zip_equal,
       if(a.city_norm = b.city_norm, 1, 0) AS city_equal,
       CASE a.ein_hash = b.ein_hash WHEN true THEN 'AGREE' WHEN false THEN 'CONFLICT'
           ELSE 'ABSTAIN' END AS ein_status
FROM lettered
