"""Jobs that train a match model, evaluate it and use it to score pairs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from onefold.learning.features import (
    FIELD_FEATURES,
    MATCH_FEATURES,
    build_feature_exprs,
)
from onefold.learning.logistic import MatchModel, TrainingSet, evaluate_model
from onefold.operators.frames import union_by_name
from onefold.operators.matching import (
    FIRST_RULE,
    PAIR,
    compare_fields,
    find_unscored_candidates,
)
from onefold.operators.review import CASE_ID, with_effective_decision
from onefold.scratch import materialize, materialize_compressed
from onefold.session import run_concurrently, create_small_df
from onefold.sources.store import TableStore
from onefold.tuning.labels import label_consensus, verdicts
from onefold.vocabulary import KEEP_SEPARATE, MERGE

MODEL_QUALITY_TABLE = "match_model_quality"
SUGGESTIONS_TABLE = "case_suggestions"
SUGGESTION_QUALITY_TABLE = "suggestion_quality"


def learn_field_weights(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit log-odds field weights on labeled pairs. Return no rows if either class is missing."""
    training_set = TrainingSet(
        label_consensus(labels, records).where("NOT held_out"), FIELD_FEATURES
    )
    # Use a tight tolerance: the weights are the output here, so even small ones must converge.
    model = training_set.fit(tolerance=1e-8)
    rows = [
        (*feature_weight, training_set.pairs)
        for feature_weight in (model.weights if model else {}).items()
    ]
    schema = "feature string, weight double, training_pairs bigint"
    return create_small_df(records.sparkSession, rows, schema)


def train_match_model(store: TableStore, labeled_pairs: DataFrame) -> str | None:
    """Fit a model on the training split and store its evaluation metrics on the holdout split.

    Return the saved model's path, or None if either class is missing from the training split.
    """
    model = TrainingSet(labeled_pairs.where("NOT held_out"), MATCH_FEATURES).fit()
    if model is None:
        return None
    path = f"{store.root}/match_model/{uuid.uuid4().hex}"
    held_out = labeled_pairs.where("held_out").withColumn(
        "probability", expr(model.probability())
    )
    with store.update() as draft:
        run_concurrently(
            lambda: model.save(path),
            lambda: draft.replace(MODEL_QUALITY_TABLE, evaluate_model(held_out)),
        )
        draft.notes["match_model"] = path
    return path


def learn_match_classifier(
    store: TableStore, records: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train and save a match model, then score all candidates and held-out pairs with it."""
    labeled_pairs = materialize(label_consensus(labels, records))
    path, candidates = run_concurrently(
        lambda: train_match_model(store, labeled_pairs),
        lambda: find_unscored_candidates(records),
    )
    held_out = labeled_pairs.where("held_out")
    pairs = union_by_name(
        compare_fields(candidates), held_out.where(f"{FIRST_RULE} IS NULL")
    )
    if path is None:
        pairs, probability_sql = pairs.limit(0), "0D"
    else:
        probability_sql = MatchModel.load(path, MATCH_FEATURES).probability()
    scored = pairs.selectExpr(*PAIR, f"{probability_sql} AS probability")
    return scored.join(
        held_out.select(*PAIR, "held_out"), list(PAIR), "left"
    ).selectExpr(
        *PAIR,
        "held_out IS TRUE AS held_out",
        "probability",
        "probability >= 0.5 AS predicted",
    )


def suggest_case_decisions(
    store: TableStore, review_pairs: DataFrame, decisions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train on the decided cases and suggest a decision for each open case.

    Suggestions are stored in a separate table and are never written to the decision ledger.
    ``labels`` is used only to evaluate the suggestions.
    """
    features = review_pairs.selectExpr(*PAIR, *build_feature_exprs(MATCH_FEATURES))
    features = materialize_compressed(features.toDF(*PAIR, *MATCH_FEATURES))
    cases = with_effective_decision(features, decisions)
    decided = cases.dropna(subset="decision").withColumn(
        "is_match", col("decision") == MERGE
    )
    training_set = TrainingSet(decided, {name: name for name in MATCH_FEATURES})
    model = training_set.fit()
    probability_sql = (
        model.probability() if model else f"{min(training_set.matches, 1)}D"
    )
    suggestion_sql = f"if(merge_probability >= 0.5, '{MERGE}', '{KEEP_SEPARATE}')"
    suggestions = (
        cases.where("decision IS NULL")
        .selectExpr(
            f"{CASE_ID} AS case_id", *PAIR, f"{probability_sql} AS merge_probability"
        )
        .selectExpr("*", f"{suggestion_sql} AS suggestion")
    )
    with store.update() as draft:
        suggestions = draft.replace(SUGGESTIONS_TABLE, suggestions)
        labeled_suggestions = suggestions.join(verdicts(labels), list(PAIR))
        metrics = evaluate_model(
            labeled_suggestions.withColumnRenamed("merge_probability", "probability")
        )
        draft.replace(SUGGESTION_QUALITY_TABLE, metrics)
    return suggestions
