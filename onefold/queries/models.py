"""Queries that train and apply match models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.learning.mixture import fit_agreement_model
from onefold.operators.matching import compare_fields, count_block_pairs_by_values
from onefold.plans import models
from onefold.queries.runs import create_snapshot_run
from onefold.sources.store import TableStore


def learn_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn field weights from manually labeled pairs."""
    run = create_snapshot_run(spark, data_dir)
    return models.learn_field_weights(run.records, run.inputs["pair_labels"])


def learn_match_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a match classifier, then predict each candidate pair's match probability."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    return models.learn_match_classifier(store, run.records, run.inputs["pair_labels"])


def learn_unlabeled_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised model of how strongly agreement on each field indicates a match."""
    pairs = count_block_pairs_by_values(create_snapshot_run(spark, data_dir).current)
    return fit_agreement_model(compare_fields(pairs))


def suggest_case_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a decision for each open case using a model trained on past steward decisions."""
    run = create_snapshot_run(spark, data_dir)
    store = TableStore(spark, output)
    review_pairs, decisions = run.need("pairs_under_review", "decisions")
    return models.suggest_case_decisions(
        store, review_pairs, decisions, run.inputs["pair_labels"]
    )
