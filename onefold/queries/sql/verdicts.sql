-- The majority verdict on each hand-judged pair that has one.
WITH votes AS (
    SELECT least(record_a, record_b) AS one, greatest(record_a, record_b) AS other,
           avg(CAST(is_match AS INTEGER)) AS support
    FROM (SELECT DISTINCT * FROM pair_labels)
    GROUP BY ALL
)
SELECT one AS record_a, other AS record_b, support > 0.5 AS is_match
FROM votes
WHERE support <> 0.5 AND one <> other
