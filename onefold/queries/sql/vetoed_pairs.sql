SELECT record_a, record_b, arg_min(rule, precedence) AS rule, max(precedence) = 4 AS reaches_review
FROM rule_hits
GROUP BY record_a, record_b
HAVING bool_or(vetoed)
