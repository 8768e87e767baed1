-- Each match edge from both its ends.
SELECT unnest([record_a, record_b]) AS record_id, unnest([record_b, record_a]) AS partner,
       origin, rule, weighted_score
FROM match_edges
