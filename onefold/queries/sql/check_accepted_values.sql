SELECT * FROM steward_decisions WHERE decision NOT IN ('MERGE', 'KEEP_SEPARATE', 'SPLIT')
