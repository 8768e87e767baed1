SELECT source_system, count(*) AS records,
       count(*) FILTER (concat(name_norm) = '') AS blank_names,
       count(*) FILTER (digits = '') AS missing_ids,
       count(*) FILTER (length(digits) = 9 AND NOT ein_valid) AS placeholder_ids,
       count(*) FILTER (ein_valid) AS valid_ids,
       records - missing_ids - placeholder_ids - valid_ids AS malformed_ids,
       count(*) FILTER (concat(street_norm) = '') AS missing_streets,
       records - count(zip) AS missing_zips,
       count(*) FILTER (zip BETWEEN -999 AND 9999) AS padded_zips,
       count(*) FILTER (zip NOT BETWEEN -9999 AND 99999) AS cut_zips
FROM comparable_rows
GROUP BY source_system
