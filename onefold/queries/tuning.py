"""Queries that evaluate the active match rules and compare them with alternatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold import rules
from onefold.operators import matching
from onefold.plans.resolution import Resolution
from onefold.queries.runs import create_snapshot_run
from onefold.session import run_concurrently
from onefold.sources.inputs import Inputs
from onefold.tuning import blocking, labels, scores, versions
from onefold.tuning.histogram import build_candidate_histogram


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule version with its weights, thresholds and completeness flag."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return rules.summarize_rule_versions(
        inputs["field_weights"], inputs["match_thresholds"]
    )


def rule_version_band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that would change band under each trial version."""
    return versions.count_band_transitions(
        *_load_trial_inputs(create_snapshot_run(spark, data_dir))
    )


def rule_version_cluster_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entities, review workload and overridden decisions for each complete version."""
    run = create_snapshot_run(spark, data_dir)
    records, active_rules, trial_rules = _load_trial_inputs(run)
    return versions.cluster_impact(records, run.decisions, active_rules, trial_rules)


def configured_scores(
    spark: SparkSession, data_dir: str, version: str = "v3"
) -> DataFrame:
    """Score candidate pairs from blocking with the field comparators configured in ``version``."""
    run = create_snapshot_run(spark, data_dir)
    field_rules = scores.get_field_rules(run.inputs["field_weights"], version)
    return scores.compute_configured_scores(
        matching.find_block_pairs(run.records), field_rules
    )


def blocking_rule_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comparisons that each blocking key would generate."""
    run = create_snapshot_run(spark, data_dir)
    keys = blocking.get_blocking_keys(run.inputs["blocking_rules"])
    return blocking.compute_blocking_costs(run.current, keys)


def multi_rule_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct candidate pairs across all compound blocking keys."""
    run = create_snapshot_run(spark, data_dir)
    keys = blocking.get_blocking_keys(run.inputs["blocking_rules"], min_terms=2)
    return blocking.find_multi_rule_pairs(run.records, keys)


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus label and field similarities for each labelled pair."""
    run = create_snapshot_run(spark, data_dir)
    consensus = labels.label_consensus(run.inputs["pair_labels"], run.records)
    return consensus.select(
        *matching.PAIR, "is_match", *matching.COMPONENTS, "ein_status", "held_out"
    )


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained matches, missed matches and false positives of each blocking key."""
    run = create_snapshot_run(spark, data_dir)
    labelled = labels.labelled_pairs(
        run.inputs["pair_labels"], matching.with_first_word(run.records)
    )
    return blocking.compute_blocking_recall(
        labelled, blocking.get_blocking_keys(run.inputs["blocking_rules"])
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute auto-match volume, precision and recall at each threshold."""
    run = create_snapshot_run(spark, data_dir)
    records, weights = run.need("records", "weights")
    labelled = labels.labelled_pairs(run.inputs["pair_labels"], records)
    return labels.threshold_sweep(records, labelled, weights)


def cluster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the final entities against labelled pairs, grouped by source systems."""
    run = create_snapshot_run(spark, data_dir)
    return labels.cluster_accuracy(run.inputs["pair_labels"], run.assignments)


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision per rule and band on labelled pairs, to show which rule to tighten."""
    run = create_snapshot_run(spark, data_dir)
    records, active_rules = run.need("records", "rules")
    labelled = labels.labelled_pairs(run.inputs["pair_labels"], records)
    return labels.rule_precision(labelled, active_rules)


def steward_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each steward's decisions agree with the pair labels."""
    run = create_snapshot_run(spark, data_dir)
    return labels.steward_accuracy(run.decisions, run.inputs["pair_labels"], run.rows)


def zip_only_band_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match, review and non-match counts when blocking on ZIP code alone."""
    run = create_snapshot_run(spark, data_dir)
    return blocking.estimate_zip_only_bands(
        *run.need("records", "weights", "thresholds")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuzzy score quantiles by tax ID status, for comparison with the thresholds."""
    run = create_snapshot_run(spark, data_dir)
    return scores.compute_score_quantiles(
        build_candidate_histogram(*run.need("records", "weights"))
    )


def _load_trial_inputs(
    run: Resolution,
) -> tuple[DataFrame, rules.MatchRules, list[rules.MatchRules]]:
    tables = run.inputs.open("field_weights", "match_thresholds")
    records, active_rules, complete_versions = run_concurrently(
        lambda: run.records,
        lambda: run.rules,
        lambda: rules.get_complete_versions(*tables),
    )
    return (
        records,
        active_rules,
        [trial for trial in complete_versions if trial != active_rules],
    )
