"""Constants for the enumerated columns in published tables."""

# Tiers: how a candidate pair was found.
EXACT_TIER = "T1"
FUZZY_TIER = "T2"
SEARCH_TIER = "T3"
TIERS = (EXACT_TIER, FUZZY_TIER, SEARCH_TIER)

# Match rules, in order of precedence.
TAX_ID_RULE = "hashed_ein"
CROSS_REFERENCE_RULE = "shared_source_id"
NAME_ADDRESS_RULE = "name_street_zip"
FUZZY_RULE = "fuzzy_blocked"
RULES = (TAX_ID_RULE, CROSS_REFERENCE_RULE, NAME_ADDRESS_RULE, FUZZY_RULE)

# Results of comparing a pair's tax ids.
AGREE = "AGREE"
CONFLICT = "CONFLICT"
ABSTAIN = "ABSTAIN"
EIN_STATUSES = (AGREE, CONFLICT, ABSTAIN)

# Bands: the match outcome assigned to a scored pair.
AUTO_MATCH = "AUTO_MATCH"
STEWARD_REVIEW = "STEWARD_REVIEW"
NO_MATCH = "NO_MATCH"
BANDS = (AUTO_MATCH, STEWARD_REVIEW, NO_MATCH)

# Review case statuses.
OPEN = "OPEN"
DECIDED = "DECIDED"
CASE_STATUSES = (OPEN, DECIDED)

# Steward decisions.
MERGE = "MERGE"
KEEP_SEPARATE = "KEEP_SEPARATE"
SPLIT = "SPLIT"
DECISIONS = (MERGE, KEEP_SEPARATE, SPLIT)

# Origin of a match edge created by a steward; automatic edges use their tier as the origin.
STEWARD = "STEWARD"

# Boolean column that is true only for records in singleton clusters.
IS_SINGLETON_COLUMN = "is_alone"
