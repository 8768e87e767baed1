-- Carried key numbers as keys. Those issued after the first run take the standard's prefix.
SELECT cluster_id,
       printf('%s-%09d',
              if(number <= (SELECT max(highest) FROM earlier_keys) AND offered > 0, 'ENT',
                 (SELECT min(prefix) FROM golden_key_standard
                  WHERE version = 'v1' AND entity_class = 'MERCHANT')),
              number) AS golden_key,
       ['NEW', 'KEPT', 'MERGED'][least(offered, 2) + 1] AS key_status, members
FROM carried_keys
