"""Logistic regression match models, trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from onefold.learning.features import build_feature_exprs
from onefold.scratch import materialize

# L2 penalty: this factor times the sum of squared weights is added to the mean log loss.
REGULARIZATION_STRENGTH = 0.0005
PATTERNS_PER_TASK = 100_000
# Probabilities are rounded to this many decimals for ranking, bounding the ROC histogram's size.
RANKING_DECIMALS = 5


@dataclass(frozen=True)
class MatchModel:
    """A fitted model and its feature definitions."""

    features: Mapping[str, str]
    fitted: LogisticRegressionModel

    @classmethod
    def load(cls, path: str, features: Mapping[str, str]) -> MatchModel:
        """Load a saved model."""
        return cls(features, LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        self.fitted.save(path)

    @property
    def weights(self) -> dict[str, float]:
        """The weight of each feature, and the ``intercept``."""
        coefficients = zip(
            self.features, self.fitted.coefficients.toArray().tolist(), strict=True
        )
        return {**dict(coefficients), "intercept": self.fitted.intercept}

    def probability(self) -> str:
        """Return a SQL expression for a pair's match probability, so scoring needs no UDF."""
        terms = zip(self.weights.values(), [*build_feature_exprs(self.features), "1"])
        return (
            "1 / (1 + exp(-("
            + " + ".join(f"{w!r}D * {term}" for w, term in terms)
            + ")))"
        )


class TrainingSet:
    """Compared pairs labelled with ``is_match``, aggregated by feature vector and label."""

    def __init__(self, labelled_pairs: DataFrame, features: Mapping[str, str]):
        self.features = features
        feature_array = expr(
            f"array({', '.join(build_feature_exprs(features))}) AS values"
        )
        self._patterns = materialize(
            labelled_pairs.groupBy(feature_array, "is_match").count()
        )
        self._pattern_count, self.pairs, self.matches = self._patterns.selectExpr(
            "count(*)",
            "ifnull(sum(count), 0)",
            "ifnull(sum(count) FILTER (WHERE is_match), 0)",
        ).first()

    def fit(self, tolerance: float = 1e-6) -> MatchModel | None:
        """Fit a model minimizing regularized log loss, or return None if either class is absent."""
        if not 0 < self.matches < self.pairs:
            return None
        examples = self._patterns.select(
            array_to_vector(col("values")).alias("features"),
            expr("double(is_match) AS label"),
            "count",
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=2 * REGULARIZATION_STRENGTH,
            standardization=False,
            tol=tolerance,
            maxIter=500,
        )
        num_partitions = math.ceil(self._pattern_count / PATTERNS_PER_TASK)
        return MatchModel(
            self.features, estimator.fit(examples.coalesce(num_partitions))
        )


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC and accuracy of ``probability`` against ``is_match``.

    AUC is the probability that a match ranks above a non-match, with ties counting as half.
    """
    histogram = predictions.groupBy(
        F.round("probability", RANKING_DECIMALS).alias("step")
    ).agg(
        expr("count_if(is_match) AS matches"),
        expr("count_if(NOT is_match) AS others"),
        expr("count_if(is_match = (probability >= 0.5)) AS correct"),
    )
    u_statistic_sql = """aggregate(
        sort_array(collect_list(struct(step, matches, others))),
        struct(0D AS below, 0D AS wins),
        (so_far, s) -> struct(so_far.below + s.others AS below,
                              so_far.wins + s.matches * (so_far.below + s.others / 2) AS wins)
    ).wins"""
    return histogram.selectExpr(
        "ifnull(sum(matches), 0) AS matches",
        "ifnull(sum(others), 0) AS non_matches",
        f"try_divide({u_statistic_sql}, double(sum(matches)) * sum(others)) AS roc_auc",
        "try_divide(sum(correct), sum(matches + others)) AS accuracy",
    )
