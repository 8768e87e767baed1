-- The hand-judged pairs, whether or not a rule finds them.
SELECT * FROM verdicts
