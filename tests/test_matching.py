"""Edge cases for match rules, bands and clustering. All businesses and tax IDs are fictitious."""

from __future__ import annotations

from datetime import date

import pytest

from onefold import Resolution, RuleError, Thresholds, rules
from onefold.operators import golden_keys, matching, review
from onefold.operators.current import get_excluded_rows
from onefold.operators.evidence import assign_bands
from onefold.quality.checks import check_kept_separate
from onefold.session import create_small_df
from onefold.sources.schemas import MERCHANT_VALUES
from onefold.tuning.scores import get_field_rules
from tests.samples import BASE_TIMESTAMP, weight_rows
from tests.support import assert_same_rows

ELM_STREET = ("5 Elm Street", "Ayr", "OH", 501)


@pytest.fixture
def make_run(make_inputs):
    return lambda **tables: Resolution(make_inputs(**tables), BASE_TIMESTAMP)


def test_excluded_rows_are_reported_with_reason(make_inputs):
    latest = ("A", "1", "New", None, None, BASE_TIMESTAMP)
    rows = [latest] * 3 + [("A", "1", "Old"), ("A", None, "Lost"), ("A", "2", "Only")]
    excluded_df = get_excluded_rows(
        make_inputs(merchants=rows)["merchants"], MERCHANT_VALUES
    )
    expected = [
        ("New", "REPEATED", 2),
        ("Old", "SUPERSEDED", 1),
        ("Lost", "MISSING_KEY", 1),
    ]
    assert_same_rows(excluded_df.select("merchant_name", "reason", "copies"), expected)


def test_cross_reference_matches_any_source_system_unless_filtered(make_run):
    merchants = [
        ("A", "1", "x", None, "7"),
        ("B", "7", "y", None, "1"),
        ("C", "7", "z", None, "7"),
    ]
    records_df = make_run(merchants=merchants).records
    pairs_df = matching.match_cross_reference(records_df).select(*matching.PAIR)
    assert_same_rows(pairs_df, [("A:1", "B:7"), ("A:1", "C:7"), ("B:7", "C:7")])
    filtered_df = matching.match_cross_reference(
        records_df, targets="source_system = 'A'"
    )
    assert_same_rows(filtered_df.select(*matching.PAIR), [("A:1", "B:7")])


def test_vetoed_match_outside_block_produces_no_evidence(make_run):
    conflicting_rows = [
        ("A", "1", "Moss", "111111111", "2"),
        ("B", "2", "Moss", "222222222"),
    ]
    run = make_run(merchants=conflicting_rows)
    assert run.evidence.isEmpty()
    vetoed_df = matching.find_vetoed_pairs(run.records)
    assert_same_rows(vetoed_df, [("A:1", "B:2", "shared_source_id", False)])


def test_missing_street_produces_null_score(make_run):
    tax_ids = {"1": "111111111", "2": "222222222", "3": None}
    run = make_run(
        merchants=[("A", key, "Moss", tax_id) for key, tax_id in tax_ids.items()],
        merchant_addresses=[("A", key, None, *ELM_STREET[1:]) for key in tax_ids],
    )
    expected = [(None, "STEWARD_REVIEW"), (None, "NO_MATCH"), (None, "NO_MATCH")]
    assert_same_rows(run.evidence.select("weighted_score", "band"), expected)
    assert_same_rows(run.cases, [("A:1__A:2", "A:1", "A:2", None, "OPEN")])


def test_band_thresholds_are_inclusive(spark):
    null_hash_exprs = [f"string(NULL) AS ein_hash_{side}" for side in "lr"]
    scores_df = spark.range(10_001).selectExpr(
        "id", "id / 1e4 AS raw_score", *null_hash_exprs
    )
    for auto_min, review_min in ((0.9, 0.7), (0.57, 0.29)):
        band_min_df = (
            assign_bands(scores_df, Thresholds(auto_min, review_min))
            .groupBy("band")
            .min("id")
        )
        expected = {"AUTO_MATCH": auto_min, "STEWARD_REVIEW": review_min, "NO_MATCH": 0}
        assert_same_rows(
            band_min_df,
            [(band, round(score * 10_000)) for band, score in expected.items()],
        )


def test_small_gap_to_runner_up_is_reported_as_review_reason(spark):
    schema = """record_a string, record_b string, band string, ein_status string,
                weighted_score double, gap_to_runner_up double"""
    rows = [
        ("a", "b", "STEWARD_REVIEW", "ABSTAIN", 0.81, gap) for gap in (0.0004, 0.05)
    ]
    reasons_df = review.review_cases(create_small_df(spark, rows, schema)).select(
        "reason"
    )
    assert_same_rows(reasons_df, [("gap 0.0004",), ("score 0.8100",)])


def test_keep_separate_overrides_merge_but_not_transitive_match(make_run):
    tables = {
        "merchant_addresses": [("A", key, *ELM_STREET) for key in ("1_", "2__x", "3")],
        "steward_decisions": [
            ("A:1___A:2__x", "KEEP_SEPARATE", "kim", date(2025, 7, 1)),
            ("A:1___A:2__x", "MERGE", "lee", date(2025, 8, 1)),
        ],
    }
    conflicting_rows = [
        ("A", "1_", "Moss", "111111111"),
        ("A", "2__x", "Moss", "222222222"),
    ]
    direct_run = make_run(merchants=conflicting_rows, **tables)
    assert_same_rows(direct_run.clusters, [("A:1_", "A:1_"), ("A:2__x", "A:2__x")])
    transitive_run = make_run(
        merchants=[*conflicting_rows, ("A", "3", "Moss")], **tables
    )
    violations_df = check_kept_separate(transitive_run.ledger, transitive_run.clusters)
    assert_same_rows(violations_df, [("A:1_", "A:2__x", "A:1_", "A:1_")])


@pytest.mark.parametrize(
    ("version", "missing"),
    [("v4", "w_zip, w_city"), ("v5", "w_name"), ("nowhere", "w_name")],
)
def test_incomplete_rule_version_raises(make_inputs, version, missing):
    with pytest.raises(RuleError, match=missing):
        Resolution(make_inputs(), BASE_TIMESTAMP, version).need("evidence")


def test_invalid_field_rules_and_missing_key_prefix_raise(make_inputs):
    weights = weight_rows("v1", "0.45 0.30") + weight_rows(
        "v2", "1 1 1 1", ["SOUNDEX"] * 4
    )
    inputs = make_inputs(field_weights=weights)
    with pytest.raises(RuleError, match="no weight for zip5"):
        get_field_rules(inputs["field_weights"], "v1")
    with pytest.raises(RuleError, match="unknown comparator 'SOUNDEX'"):
        get_field_rules(inputs["field_weights"], "v2")
    with pytest.raises(RuleError, match="no golden key prefix"):
        rules.get_key_prefix(inputs["golden_key_standard"], entity_class="SUPPLIER")


def test_key_width_overflow_raises(spark):
    clusters_df = spark.range(10).selectExpr("string(id) AS cluster_id")
    assert golden_keys.generate_keys(clusters_df, width=2, after=89)[1] == 99
    with pytest.raises(golden_keys.GoldenKeyError, match="does not fit"):
        golden_keys.generate_keys(clusters_df, width=2, after=90)


def test_reissuing_retired_key_raises(spark):
    clusters_df = create_small_df(
        spark, [("new", "new")], "record_id string, cluster_id string"
    )
    retired_rows = [("gone", "ENT-000000002")]
    previous_df = create_small_df(
        spark, retired_rows, "record_id string, golden_key string"
    )
    with pytest.raises(golden_keys.GoldenKeyError, match="issued before"):
        golden_keys.assign_stable_keys(clusters_df, previous_df, "ENT", highest=1)
