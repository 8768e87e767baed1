WITH chosen AS (
    SELECT DISTINCT ON (field) field, comparator, weight FROM field_weights
    WHERE version = 'v3'
    ORDER BY weight DESC, comparator
), fields AS (
    SELECT record_a, record_b, unnest(['name_norm', 'street_norm', 'zip5', 'city_norm']) AS field,
           unnest([a.name_norm, a.street_norm, a.zip5, a.city_norm]) AS one,
           unnest([b.name_norm, b.street_norm, b.zip5, b.city_norm]) AS other
    FROM side_by_side
    WHERE blocked
), lettered AS (
    SELECT *, array_to_string(list_distinct(string_split(one || other, '')), '') AS letters,
           array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS ascii
    FROM fields
), percents AS (
    SELECT record_a, record_b, field, weight,
           translate(one, letters, ascii) AS x, translate(other, letters, ascii) AS y,
           greatest(length(x), length(y)) AS longer,
           CAST(CASE comparator
               WHEN 'EXACT' THEN if(x = y, 100, 0)
               WHEN 'JAROWINKLER' THEN floor(100 * jaro_winkler_similarity(x, y) + 1e-9)
               WHEN 'EDITDISTANCE' THEN 100 * (longer - levenshtein(x, y)) // greatest(longer, 1)
           END AS INTEGER) AS pct
    FROM lettered JOIN chosen USING (field)
)
SELECT record_a, record_b,
       max(pct) FILTER (field = 'name_norm') AS name_pct,
       max(pct) FILTER (field = 'street_norm') AS street_pct,
       max(pct) FILTER (field = 'zip5') AS zip_pct,
       max(pct) FILTER (field = 'city_norm') AS city_pct,
       if(count(pct) = 4, CAST(sum(weight * pct) * 0.01 AS DOUBLE), NULL) AS score
FROM percents
GROUP BY record_a, record_b
