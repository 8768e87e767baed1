SELECT own.record_id, count(DISTINCT other.ein_hash) AS tax_ids, count(*) AS partners,
       min(weighted_score) AS weakest_score
FROM match_arcs
JOIN comparable_rows own USING (record_id)
JOIN comparable_rows other ON other.record_id = partner
WHERE origin <> 'STEWARD' AND other.ein_valid AND NOT own.ein_valid
GROUP BY own.record_id
HAVING tax_ids > 1
