SELECT golden_key, source_system, source_key, DATE '2026-01-01' AS effective_from,
       CAST(NULL AS DATE) AS effective_to, 'Y' AS active
FROM resolve_merchants
