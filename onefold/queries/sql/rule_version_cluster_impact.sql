WITH RECURSIVE arcs AS (
    SELECT version, unnest([record_a, record_b]) AS record_id,
           unnest([record_b, record_a]) AS partner
    FROM versioned_edges
), reach(version, record_id, label) AS (
    SELECT version, record_id, record_id FROM comparable_rows JOIN rule_settings ON complete
    UNION
    SELECT version, partner, label FROM reach JOIN arcs USING (version, record_id)
    WHERE label < partner
), labels AS (
    SELECT version, record_id, min(label) AS label FROM reach GROUP BY ALL
), sizes AS (
    SELECT version, label, count(*) AS size, count(*) FILTER (label <> cluster_id) AS moved
    FROM labels JOIN cluster_records USING (record_id)
    GROUP BY version, label
), kept_apart AS (
    SELECT record_a, record_b FROM decision_ledger WHERE decision = 'KEEP_SEPARATE'
)
SELECT r.version,
       (SELECT count(*) FROM banded_pairs p
        WHERE p.version = r.version AND band = 'STEWARD_REVIEW') AS cases,
       count(size) AS entities, coalesce(max(size), 0) AS largest_entity,
       CAST(coalesce(sum(moved), 0) AS BIGINT) AS moved_records,
       (SELECT count(*) FROM banded_pairs p SEMI JOIN kept_apart USING (record_a, record_b)
        WHERE p.version = r.version AND band = 'AUTO_MATCH') AS overridden_pairs
FROM rule_settings r LEFT JOIN sizes USING (version)
WHERE complete
GROUP BY r.version
