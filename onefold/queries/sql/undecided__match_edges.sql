-- The edges before any steward has decided.
SELECT * FROM match_edges WHERE origin <> 'STEWARD'
