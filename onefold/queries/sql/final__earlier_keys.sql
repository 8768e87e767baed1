-- The final run follows the snapshot's.
SELECT * FROM earlier_keys
