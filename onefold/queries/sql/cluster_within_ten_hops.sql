WITH RECURSIVE steps AS (
    SELECT record_id, partner FROM match_arcs
    UNION ALL
    SELECT record_id, record_id FROM comparable_rows
), labels(record_id, label, hop) AS (
    SELECT record_id, record_id, 0 FROM comparable_rows
    UNION ALL
    SELECT partner, min(label), hop + 1 FROM labels JOIN steps USING (record_id)
    WHERE hop < 10
    GROUP BY partner, hop
)
SELECT record_id, label AS cluster_id, label <> whole.cluster_id AS cut_short
FROM labels JOIN cluster_records whole USING (record_id)
WHERE hop = 10
