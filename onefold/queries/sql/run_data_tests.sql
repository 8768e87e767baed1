WITH keys(tested, value) AS (
    SELECT 'normalize_records.record_id', record_id FROM normalize_records
    UNION ALL SELECT 'review_cases.case_id', case_id FROM review_cases
    UNION ALL SELECT 'golden_records.golden_key', golden_key FROM golden_records
), offences(test_name) AS (
    SELECT tested || '.unique' FROM keys GROUP BY tested, value HAVING count(value) > 1
    UNION ALL SELECT tested || '.not_null' FROM keys WHERE value IS NULL
    UNION ALL SELECT 'crosswalk.golden_key.not_null' FROM crosswalk WHERE golden_key IS NULL
    UNION ALL SELECT 'candidate_pairs.tier.accepted' FROM candidate_pairs
        WHERE tier NOT IN ('T1', 'T2', 'T3') GROUP BY tier
    UNION ALL SELECT 'match_evidence.band.accepted' FROM match_evidence
        WHERE band NOT IN ('AUTO_MATCH', 'STEWARD_REVIEW', 'NO_MATCH') GROUP BY band
    UNION ALL SELECT 'match_evidence.ein_status.accepted' FROM match_evidence
        WHERE ein_status NOT IN ('AGREE', 'CONFLICT', 'ABSTAIN') GROUP BY ein_status
    UNION ALL SELECT 'review_cases.status.accepted' FROM review_cases
        WHERE status NOT IN ('OPEN', 'DECIDED') GROUP BY status
    UNION ALL SELECT 'decision_ledger.decision.accepted' FROM decision_ledger
        WHERE decision NOT IN ('MERGE', 'KEEP_SEPARATE', 'SPLIT') GROUP BY decision
    UNION ALL SELECT 'no_conflict_auto_match' FROM match_evidence
        WHERE (ein_status, band) = ('CONFLICT', 'AUTO_MATCH')
    UNION ALL SELECT 'kept_separate' FROM check_kept_separate
    UNION ALL SELECT 'one_active_mapping' FROM crosswalk
        GROUP BY source_system, source_key HAVING count(*) FILTER (active = 'Y') > 1
), tests(test_name) AS (
    SELECT unnest([
        'normalize_records.record_id.unique', 'normalize_records.record_id.not_null',
        'review_cases.case_id.unique', 'review_cases.case_id.not_null',
        'golden_records.golden_key.unique', 'golden_records.golden_key.not_null',
        'crosswalk.golden_key.not_null', 'candidate_pairs.tier.accepted',
        'match_evidence.band.accepted', 'match_evidence.ein_status.accepted',
        'review_cases.status.accepted', 'decision_ledger.decision.accepted',
        'no_conflict_auto_match', 'kept_separate', 'one_active_mapping'])
)
SELECT test_name, count(offences.test_name) AS failures, failures = 0 AS passed
FROM tests LEFT JOIN offences USING (test_name)
GROUP BY test_name
