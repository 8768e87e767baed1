SELECT decided_by, count(*) AS rulings, count(is_match) AS judged,
       count(*) FILTER (decision = 'MERGE' AND NOT is_match) AS wrong_merges,
       count(*) FILTER (decision <> 'MERGE' AND is_match) AS wrong_separations,
       avg(CAST((decision = 'MERGE') = is_match AS INTEGER)) AS accuracy
FROM (SELECT DISTINCT * FROM cut_decisions)
LEFT JOIN verdicts ON record_a = least(one, other) AND record_b = greatest(one, other)
WHERE decision IN ('MERGE', 'KEEP_SEPARATE', 'SPLIT') AND one <> other
  AND one IN (SELECT record_id FROM comparable_rows)
  AND other IN (SELECT record_id FROM comparable_rows)
GROUP BY decided_by
