SELECT rule, band, count(*) AS judged, count(*) FILTER (is_match) AS matches,
       matches / judged AS match_share
FROM scored_pairs JOIN verdicts USING (record_a, record_b)
GROUP BY rule, band
