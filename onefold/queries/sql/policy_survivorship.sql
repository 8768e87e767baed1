WITH policies AS (
    SELECT DISTINCT * FROM survivorship_policy
    WHERE field IN ('legal_name', 'address', 'ein_hash')
      AND policy IN ('PRIORITY', 'RECENCY', 'VALID_FIRST')
), offers AS (
    SELECT cluster_id, record_id, source_system, policies.*,
           CASE WHEN field = 'legal_name' THEN name_norm
                WHEN field = 'ein_hash' THEN ein_hash
                WHEN coalesce(street_norm, city_norm, zip5) IS NOT NULL
                    THEN concat(street_norm, '|', city_norm, '|', zip5) END AS offered,
           if(field = 'address', address_ts, record_ts) AS changed_at,
           offered IS NULL AND null_handling IS NOT DISTINCT FROM 'SKIP_NULLS' AS skipped
    FROM cluster_members, policies
)
SELECT DISTINCT ON (cluster_id, version, field, policy, null_handling)
       cluster_id, version, field, policy, null_handling,
       offered AS golden_value, if(skipped, NULL, record_id) AS source_record
FROM offers LEFT JOIN source_ranks USING (version, field, source_system)
ORDER BY skipped, policy = 'VALID_FIRST' AND offered IS NULL,
         if(policy = 'RECENCY', -epoch_us(changed_at), coalesce(source_rank, 999)), record_id
