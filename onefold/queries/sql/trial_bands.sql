-- The bands of tier 2 under the comparators, weights and thresholds of version v3.
SELECT record_a, record_b,
       CASE WHEN a.ein_hash <> b.ein_hash THEN 'STEWARD_REVIEW'
            WHEN CAST(score AS DECIMAL(9, 4)) >= auto_min THEN 'AUTO_MATCH'
            WHEN CAST(score AS DECIMAL(9, 4)) >= review_min THEN 'STEWARD_REVIEW' END AS band
FROM trial__configured_scores
JOIN trial__side_by_side USING (record_a, record_b)
JOIN rule_settings ON version = 'v3'
