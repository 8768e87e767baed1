-- Every change once.
SELECT DISTINCT *, source_key IS NOT NULL AND op IN ('UPSERT', 'DELETE') AS usable
FROM merchant_changes
