"""The Fellegi-Sunter match model, estimated without labels by expectation-maximization.

Each pair is reduced to an agreement pattern in which each of four fields agrees, disagrees or is
missing. Spark counts the pairs for all 81 patterns in one pass, and EM iterates on those counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from onefold.session import create_small_df

ITERATIONS = 20
# Initial estimates: the match prior and the agreement probabilities for matches and non-matches.
INITIAL_MATCH_PRIOR = 0.1
INITIAL_M_PROB = 0.9
INITIAL_U_PROB = 0.1
# Probabilities are clipped to [PROB_EPSILON, 1 - PROB_EPSILON].
PROB_EPSILON = 1e-6

# Agreement predicate for each field; evaluates to null when the field is missing.
AGREEMENT_CONDITIONS = {
    "name": "name_pct >= 90",
    "street": "street_pct >= 90",
    "city": "city_norm_l = city_norm_r",
    "ein": "ein_hash_l = ein_hash_r",
}


def fit_agreement_model(
    comparisons: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate field agreement probabilities for matches (``m_prob``) and non-matches (``u_prob``).

    Each input row is weighted by its ``pairs`` column, the number of pairs it represents.
    """
    patterns = comparisons.groupBy(
        *[expr(f"int({sql})") for sql in AGREEMENT_CONDITIONS.values()]
    )
    table = np.array(patterns.sum("pairs").collect(), float).reshape(
        -1, len(AGREEMENT_CONDITIONS) + 1
    )
    counts = table[:, -1]
    agrees = table[:, :-1] == 1
    observed = ~np.isnan(table[:, :-1])

    def likelihood(probs: np.ndarray) -> np.ndarray:
        return np.where(agrees, probs, 1 - probs).prod(axis=1, where=observed)

    def reestimate(probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        observed_weight = weights @ observed
        rates = np.divide(
            weights @ agrees,
            observed_weight,
            out=probs.copy(),
            where=observed_weight > 0,
        )
        return rates.clip(PROB_EPSILON, 1 - PROB_EPSILON)

    prior = INITIAL_MATCH_PRIOR
    m, u = np.full(len(AGREEMENT_CONDITIONS), INITIAL_M_PROB), np.full(
        len(AGREEMENT_CONDITIONS), INITIAL_U_PROB
    )
    for _ in range(iterations if len(counts) else 0):
        joint_m, joint_u = prior * likelihood(m), (1 - prior) * likelihood(u)
        matches, non_matches = (
            counts * joint / (joint_m + joint_u) for joint in (joint_m, joint_u)
        )
        prior = float(
            np.clip(matches.sum() / counts.sum(), PROB_EPSILON, 1 - PROB_EPSILON)
        )
        m, u = reestimate(m, matches), reestimate(u, non_matches)

    rows = [
        (
            field,
            float(m[index]),
            float(u[index]),
            prior,
            int(counts @ observed[:, index]),
        )
        for index, field in enumerate(AGREEMENT_CONDITIONS)
    ]
    schema = "field string, m_prob double, u_prob double, match_share double, observed_pairs bigint"
    return create_small_df(comparisons.sparkSession, rows, schema)
