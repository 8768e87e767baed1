-- The records before the last source system was added.
SELECT * FROM current_rows WHERE source_system <> 'ASSET'
