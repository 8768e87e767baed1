-- The weights and thresholds of each version, as exact decimals.
WITH entries AS (
    SELECT version, 'field ' || field AS setting, weight AS value FROM field_weights
    UNION ALL
    SELECT version, 'band ' || band, min_score FROM match_thresholds
)
SELECT version,
       max(value) FILTER (setting = 'field name_norm') AS w_name,
       max(value) FILTER (setting = 'field street_norm') AS w_street,
       max(value) FILTER (setting = 'field zip5') AS w_zip,
       max(value) FILTER (setting = 'field city_norm') AS w_city,
       max(value) FILTER (setting = 'band AUTO_MATCH') AS auto_min,
       max(value) FILTER (setting = 'band STEWARD_REVIEW') AS review_min,
       w_name + w_street + w_zip + w_city + auto_min + review_min IS NOT NULL AS complete
FROM entries
GROUP BY version
