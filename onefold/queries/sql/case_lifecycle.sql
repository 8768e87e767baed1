SELECT * EXCLUDE (rulings, disputed) REPLACE (if(decision IS NULL, 'OPEN', 'DECIDED') AS status)
FROM review_cases LEFT JOIN standing_decisions USING (record_a, record_b)
