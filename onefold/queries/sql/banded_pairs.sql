-- The compared pairs with their exact score and their band under every complete rule version.
SELECT p.* EXCLUDE (a, b), version,
       CAST(if(tier = 'T1', 1, (w_name * name_pct + w_street * street_pct) * 0.01
                               + w_zip * zip_equal + w_city * city_equal)
            AS DECIMAL(9, 4)) AS score,
       CAST(score AS DOUBLE) AS weighted_score,
       CASE WHEN score >= auto_min AND ein_status <> 'CONFLICT' THEN 'AUTO_MATCH'
            WHEN score >= review_min OR ein_status = 'CONFLICT' THEN 'STEWARD_REVIEW'
            ELSE 'NO_MATCH' END AS band
FROM compared_pairs p JOIN rule_settings ON complete
