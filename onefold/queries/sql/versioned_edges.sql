-- The match edges under every complete rule version.
WITH rulings AS (SELECT case_id, list(decision) AS given FROM steward_decisions GROUP BY case_id)
SELECT version, record_a, record_b, if(band = 'AUTO_MATCH', tier, 'STEWARD') AS origin, rule,
       weighted_score
FROM banded_pairs LEFT JOIN rulings ON case_id = concat(record_a, '__', record_b)
WHERE band = 'AUTO_MATCH'
   OR band = 'STEWARD_REVIEW' AND list_contains(given, 'MERGE')
      AND NOT list_contains(given, 'KEEP_SEPARATE')
