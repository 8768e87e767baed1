SELECT record_id, count(*) AS occurrences,
       (SELECT count(*) FROM merchants m
        WHERE m.source_system = n.source_system AND m.source_key = n.source_key) AS merchant_rows,
       (SELECT count(*) FROM merchant_addresses a
        WHERE a.source_system = n.source_system AND a.source_key = n.source_key) AS address_rows
FROM normalize_records n
WHERE record_id IS NOT NULL
GROUP BY record_id, source_system, source_key
HAVING occurrences > 1
