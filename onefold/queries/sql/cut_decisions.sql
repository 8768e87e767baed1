-- Decisions with the two halves of their case id.
SELECT *, unnest(regexp_extract(case_id, '(?s)^(.*?)__(.*)$', ['one', 'other']))
FROM steward_decisions
