"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from onefold.llm import queries
from onefold.llm.corpus import sample_labelled_texts
from onefold.llm.fitting import score_documents, sigmoid
from onefold.llm.quality import fit_quality, fit_temperature
from onefold.llm.random_indexing import Tokens, learn_word_vectors
from onefold.llm.toxicity import generate_counterfactuals, fit_toxicity
from onefold.session import create_small_df
from tests.llm.texts import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_docs_df,
    generate_text,
    load_shared_table,
)
from tests.support import data_folder


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "query, column, threshold, least_right",
    [
        (queries.quality_scores, "quality", 0.5, 0.95),
        (queries.toxicity_scores, "toxic", 0.7, 0.9),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, query, column, threshold, least_right
):
    rows_by_id = collect_by_id(query(spark, data_folder("sf0.1")))
    assert len(rows_by_id) == len(load_shared_table("documents", "sf0.1"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    held_out = [
        row
        for row in load_shared_table("labels", "sf0.1")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    if column == "toxic":
        # Low-quality documents often keep the original text's label after losing its toxic terms.
        held_out = [row for row in held_out if row["quality"] == 1]
    for label in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row[column] == label
        ]
        assert predictions.count(label) >= least_right * len(predictions) > 0


def test_training_labels_exclude_held_out_split(spark):
    training_labels = queries.read_training_labels(
        spark, data_folder("sf0.01"), "quality"
    ).collect()
    assert {zlib.crc32(str(row.doc_id).encode()) % 3 for row in training_labels} == {
        0,
        2,
    }


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs_df = documents(spark, ["text"] * 10)
    invalid_labels = [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (99, 1)]
    labels_df = make_labels_df(spark, [*invalid_labels, (3, 1), (3, 1), (4, 0), (5, 1)])
    assert collect_by_id(sample_labelled_texts(docs_df, labels_df, 100)).keys() == {
        3,
        4,
        5,
    }
    assert sample_labelled_texts(docs_df, labels_df, 2).count() == 2


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_scores_depend_only_on_text(spark, fit):
    docs_df = make_edge_case_docs_df(spark)
    model = fit(
        docs_df, make_labels_df(spark, [(0, 0), (2, 0), (5, 1), (9, 1), (10, 0)])
    )
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_id(score_documents(docs_df, model)).items()
    }
    assert scores.keys() == ODD_TEXTS.keys() and all(
        0 <= p <= 1 for p in scores.values()
    )
    assert (scores[0], scores[5]) == (scores[1], scores[-7])
    assert scores[8] == pytest.approx(model.probabilities(pa.array([ODD_TEXTS[8]]))[0])


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_model_fit_on_empty_input_predicts_one_half(spark, fit):
    model = fit(documents(spark, []), make_labels_df(spark, []))
    assert model.probabilities(pa.array(["", "some text"])).tolist() == [0.5, 0.5]
    assert score_documents(documents(spark, []), model).count() == 0


def test_words_in_same_context_get_similar_vectors(spark):
    docs_df = documents(
        spark, ["the cat sleeps", "the dog sleeps", "pay ten euros"] * 9
    )
    vectors = learn_word_vectors(docs_df)
    cat, dog, ten = vectors.contexts[Tokens.of(pa.array(["cat dog ten"])).slots.values]
    assert cat @ dog > 0.99 and cat @ ten < 0.7
    assert np.array_equal(
        vectors.contexts, learn_word_vectors(docs_df.repartition(3)).contexts
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    true_logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(true_logits)).astype(int)
    assert fit_temperature(3 * true_logits, targets) == pytest.approx(3, rel=0.1)


def test_counterfactuals_swap_whole_terms_per_sentence():
    counterfactuals = generate_counterfactuals(
        "Many woman-made tools. Nothing here! A MAN", [("man", "woman")]
    )
    assert list(counterfactuals) == [
        ("many woman-made tools", ["many man-made tools"]),
        (" a man", [" a woman"]),
    ]


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(spark):
    # Synthetic biased sample in which two identity terms appear only in toxic texts.
    identity_terms = ["muslim", "gay"]
    insults = ["idiot", "moron", "loser", "fool", "creep"]
    toxic = [
        f"{generate_text(n, 8)} the {identity_terms[n % 2]} {insults[n % 5]}"
        for n in range(200)
    ]
    clean = [
        f"{generate_text(n, 8)} the {['christian', 'straight'][n % 2]} baker"
        for n in range(600)
    ]
    docs_df = documents(spark, toxic + clean)
    labels_df = make_labels_df(spark, [(n, int(n < len(toxic))) for n in range(800)])
    neutral = pa.array(["she is a muslim teacher", "my gay neighbour sings"])
    abusive = pa.array(["what an idiot", "the christian moron"])

    assert (
        fit_toxicity(docs_df, labels_df, fairness=0).probabilities(neutral).max() > 0.7
    )
    debiased_model = fit_toxicity(docs_df, labels_df)
    assert debiased_model.probabilities(neutral).max() < 0.05
    assert debiased_model.probabilities(abusive).min() > 0.7
