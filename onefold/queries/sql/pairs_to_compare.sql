-- The candidate pairs, each under its first rule.
SELECT record_a, record_b, arg_min(rule, precedence) AS rule,
       if(min(precedence) < 4, 'T1', 'T2') AS tier, max(precedence) = 4 AS blocked
FROM rule_hits
WHERE NOT vetoed
GROUP BY record_a, record_b
