SELECT relation_name, layer, if(layer = 'staging', 'view', 'table') AS kind, row_count
FROM (VALUES
    ('stage_merchants', 'staging', (SELECT count(*) FROM stage_merchants)),
    ('stage_addresses', 'staging', (SELECT count(*) FROM stage_addresses)),
    ('normalize_records', 'mdm', (SELECT count(*) FROM normalize_records)),
    ('exact_pairs', 'mdm', (SELECT count(*) FROM exact_pairs)),
    ('fuzzy_pairs', 'mdm', (SELECT count(*) FROM fuzzy_pairs)),
    ('candidate_pairs', 'mdm', (SELECT count(*) FROM candidate_pairs)),
    ('match_evidence', 'mdm', (SELECT count(*) FROM match_evidence)),
    ('review_cases', 'mdm', (SELECT count(*) FROM review_cases)),
    ('decision_ledger', 'mdm', (SELECT count(*) FROM decision_ledger)),
    ('cluster_records', 'mdm', (SELECT count(*) FROM cluster_records)),
    ('golden_records', 'mdm', (SELECT count(*) FROM golden_records)),
    ('crosswalk', 'mdm', (SELECT count(*) FROM crosswalk)),
    ('enrich_records', 'gold_core', (SELECT count(*) FROM enrich_records)),
    ('entity_dimension', 'gold_core', (SELECT count(*) FROM entity_dimension))
) published(relation_name, layer, row_count)
