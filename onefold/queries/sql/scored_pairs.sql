-- The banded pairs under the rules in force.
SELECT * FROM banded_pairs WHERE version = 'v1'
