from __future__ import annotations

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from onefold.queries import models
from tests import samples
from tests.support import data_folder, expected_rows, write_tables

FEATURES = ("name", "street", "zip", "city", "ein_agree", "ein_conflict", "intercept")


@pytest.fixture(params=["messy", "shared"])
def folder(request, messy):
    return messy if request.param == "messy" else data_folder("sf0.01")


def index_by_pair(rows) -> dict:
    return {(row["record_a"], row["record_b"]): row for row in rows}


def build_features_and_labels(
    labeled_pairs: list[dict],
) -> tuple[np.ndarray, np.ndarray]:
    features = [
        [(row["name_pct"] or 0) / 100, (row["street_pct"] or 0) / 100]
        + [row["zip_equal"], row["city_equal"]]
        + [row["ein_status"] == "AGREE", row["ein_status"] == "CONFLICT", 1]
        for row in labeled_pairs
    ]
    return np.array(features, float), np.array(
        [row["is_match"] for row in labeled_pairs]
    )


def fit_reference_weights(labeled_pairs: list[dict]) -> np.ndarray:
    """Fit L2-regularized logistic regression on the training pairs using Newton's method."""
    features, labels = build_features_and_labels(
        [row for row in labeled_pairs if not row["held_out"]]
    )
    penalty = np.diag([0.001] * 6 + [0])
    weights = np.zeros(7)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(features) + penalty @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            features
        ) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def test_field_weights_converge_to_optimum(spark, folder):
    labeled_pairs = expected_rows(folder, "label_consensus")
    actual = models.learn_field_weights(spark, folder).collect()
    assert [row.feature for row in actual] == list(FEATURES)
    assert [row.weight for row in actual] == pytest.approx(
        fit_reference_weights(labeled_pairs), rel=0.002
    )
    assert {row.training_pairs for row in actual} == {
        sum(not row["held_out"] for row in labeled_pairs)
    }


def test_held_out_labels_do_not_leak_into_training(spark, messy, tmp_path):
    held_out = index_by_pair(
        row for row in expected_rows(messy, "label_consensus") if row["held_out"]
    )
    flipped_dir = shutil.copytree(messy, tmp_path / "flipped")
    labels = pq.read_table(f"{messy}/pair_labels.parquet")
    rows = labels.to_pylist()
    for row in rows:
        if tuple(sorted([row["record_a"], row["record_b"]])) in held_out:
            row["is_match"] = None if row["is_match"] is None else not row["is_match"]
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), flipped_dir / "pair_labels.parquet"
    )

    def predict_probabilities(input_dir) -> dict:
        predictions = models.learn_match_classifier(spark, str(input_dir)).collect()
        return {
            pair: row.probability for pair, row in index_by_pair(predictions).items()
        }

    assert predict_probabilities(flipped_dir) == pytest.approx(
        predict_probabilities(messy), abs=1e-3
    )


def test_single_class_labels_produce_no_model(spark, tmp_path):
    tables = samples.SCENARIO | {
        "steward_decisions": samples.SCENARIO["steward_decisions"][:1],
        "pair_labels": [
            ("ASSET:55", "LEDGER:270", True),
            ("PORTAL:905", "CRM:K-7", True),
        ],
    }
    folder = write_tables(tmp_path, tables)
    assert models.learn_field_weights(spark, folder).isEmpty()
    assert models.learn_match_classifier(spark, folder).isEmpty()
    suggestions = models.suggest_case_decisions(spark, folder).collect()
    assert [tuple(row[3:]) for row in suggestions] == [(1.0, "MERGE")] * 3


def test_unlabeled_model_matches_per_pair_em_reference(spark, folder):
    def build_comparison_vector(row: dict) -> list:
        exact_matches = [
            (
                None
                if None in (row["a"][name], row["b"][name])
                else row["a"][name] == row["b"][name]
            )
            for name in ("city_norm", "ein_hash")
        ]
        fuzzy_matches = [
            None if row[n] is None else row[n] >= 90 for n in ("name_pct", "street_pct")
        ]
        return fuzzy_matches + exact_matches

    vectors = [
        build_comparison_vector(row)
        for row in expected_rows(folder, "compared_pairs")
        if row["blocked"]
    ]
    agreement = np.array(vectors, float)
    observed = ~np.isnan(agreement)
    prior, m, u = 0.1, np.full(4, 0.9), np.full(4, 0.1)
    for _ in range(20):
        likelihood_m, likelihood_u = (
            np.nanprod(agreement * p + (1 - agreement) * (1 - p), axis=1)
            for p in (m, u)
        )
        posterior = (
            prior * likelihood_m / (prior * likelihood_m + (1 - prior) * likelihood_u)
        )
        rates = [
            weight @ np.nan_to_num(agreement) / (weight @ observed)
            for weight in (posterior, 1 - posterior)
        ]
        prior, m, u = (
            np.clip(value, 1e-6, 1 - 1e-6) for value in (posterior.mean(), *rates)
        )

    actual = models.learn_unlabeled_match_model(spark, folder).collect()
    assert [row.field for row in actual] == ["name", "street", "city", "ein"]
    expected = np.column_stack([m, u, [prior] * 4, observed.sum(axis=0)])
    assert np.array([row[1:] for row in actual]) == pytest.approx(expected, rel=1e-9)
