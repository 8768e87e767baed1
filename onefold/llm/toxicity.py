"""A toxicity classifier trained for counterfactual fairness across identity terms.

The model is a logistic regression on binary word and word-prefix features. In labelled data, terms
for frequently targeted groups correlate with toxicity. To reduce this bias, each labelled sentence
containing an identity term is paired with counterfactuals that substitute another term, and the
difference between their logits is penalised (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import (
    Batches,
    RaggedArray,
    coalesce_batches,
    lookup_sorted,
    mix64,
    slice_batches,
)
from onefold.llm.corpus import sample_labelled_texts, prepare_texts
from onefold.llm.fitting import optimize_adam, sigmoid
from onefold.llm.words import (
    int64_windows,
    hash_strings,
    hash_words,
    split_lowercase_words,
)
from onefold.scratch import materialize_as_table

register_pickle_by_value(__name__)

# Identity terms on the same line are interchangeable within a sentence.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "christian muslim jewish hindu buddhist sikh catholic atheist",
        "christians muslims jews hindus buddhists sikhs catholics atheists",
        "gay lesbian bisexual transgender queer homosexual heterosexual straight",
        "gays lesbians bisexuals homosexuals heterosexuals",
        "black white asian latino hispanic arab african european indigenous",
        "blacks whites asians latinos hispanics arabs africans europeans",
        "american mexican chinese indian nigerian german russian",
        "americans mexicans indians nigerians germans russians",
        "man woman boy girl",
        "men women boys girls",
        "male female nonbinary",
        "immigrant refugee foreigner citizen",
        "immigrants refugees foreigners citizens",
        "deaf blind disabled autistic elderly young",
    )
)
# Prefix lengths in bytes. Prefix features let the inflected forms of a word share weights.
STEM_BYTES = (4, 5, 6, 7)
# Feature selection threshold: G-test of association with the toxic label at p < 0.001.
MIN_CHI_SQUARED = 10.83
# Training keeps the features with the highest G statistic and the most frequent distinct swaps.
MAX_FEATURES = 4096
MAX_SWAPS = 100_000
WEIGHT_DECAY = 0.3
STEPS = 400
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_COALESCE_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature hashes in ascending order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. Surrounding clean text does not dilute it."""
        indices = _feature_indices(texts, self.features)
        return sigmoid(
            RaggedArray(self.weights[indices.values], indices.bounds).sums() + self.bias
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for toxic, 0 for clean). ``fairness`` is the
    weight of a sentence's mean squared logit difference under identity swaps, relative to a
    document's cross-entropy loss. Null, conflicting and orphaned labels are ignored. If there are
    no labels, every text scores 0.5.
    """
    sample = sample_labelled_texts(prepare_texts(docs), labels, max_examples)
    selected = _select_features(sample)
    features = selected["feature"].to_numpy()
    examples = (
        sample.mapInArrow(
            partial(_featurize_batches, features=features), "label int, held binary"
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("held", "ascending")])
    )
    swaps = (
        sample.mapInArrow(
            partial(_featurize_swaps, features=features, identity_terms=identity_terms),
            "lost binary, gained binary, options long",
        )
        .groupBy("lost", "gained", "options")
        .agg(expr("count(*) / options AS sentences"))
        .orderBy(desc("sentences"), "lost", "gained", "options")
        .limit(MAX_SWAPS)
        .toArrow()
    )
    return ToxicityModel(
        features, *_train(examples, swaps, selected["lift"].to_numpy(), fairness)
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, list[str]]]:
    """Yield each lowercased sentence and its counterfactuals, once per identity term it contains."""
    term_groups = {term: terms for terms in identity_terms for term in terms}
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        for term in sorted(term_groups.keys() & re.findall(r"\w+", sentence)):
            replacements = [other for other in term_groups[term] if other != term]
            yield sentence, [
                re.sub(rf"\b{term}\b", other, sentence) for other in replacements
            ]


def _extract_features(texts: pa.Array) -> RaggedArray:
    words, bounds = split_lowercase_words(texts)
    word_bytes = RaggedArray.unpack(words)
    word_hashes = hash_strings(words)
    prefixes = int64_windows(word_bytes.values)[word_bytes.bounds[:-1]]
    lengths = word_bytes.sizes
    stems = [
        np.where(lengths > n, mix64(prefixes << 64 - 8 * n | n), word_hashes)
        for n in STEM_BYTES
    ]
    features = np.stack([word_hashes, *stems], axis=1)
    return RaggedArray(features.ravel(), bounds * features.shape[1]).tally()[0]


def _feature_indices(texts: pa.Array, features: np.ndarray) -> RaggedArray:
    """Return the indices into ``features`` of the features present in each text."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[features & 0xFFFF] = True
    hashes = _extract_features(texts)
    hashes = hashes.where(prefilter[hashes.values & 0xFFFF])
    found, indices = lookup_sorted(features, hashes.values)
    return RaggedArray(indices.astype(np.int32), hashes.where(found).bounds)


def _select_features(sample: DataFrame) -> pa.Table:
    """Select the features most associated with the toxic label, along with their log ``lift``.

    Class proportions use feature counts rather than row counts, to control for document length.
    """
    counts = materialize_as_table(
        sample.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    n_toxic, n_clean = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    g_statistic_sql = f"""2 * (toxic * ln(toxic / (toxic + clean) / {toxic_rate}D)
                        + ifnull(clean * ln(clean / (toxic + clean) / {1 - toxic_rate}D), 0))"""
    lift_sql = f"ln((toxic / {toxic_rate}D + 1) / (clean / {1 - toxic_rate}D + 1))"
    return (
        counts.selectExpr(
            "feature", f"{lift_sql} AS lift", f"{g_statistic_sql} AS evidence"
        )
        .where(f"lift > 0 AND evidence >= {MIN_CHI_SQUARED}")
        .orderBy(desc("evidence"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()
        .sort_by("feature")
    )


def _count_features(batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, _COALESCE_BYTES):
        extracted = [_extract_features(part["text"]) for part in slice_batches([batch])]
        features = np.concatenate([part.values for part in extracted])
        is_toxic = (
            batch["label"]
            .to_numpy()
            .repeat(np.concatenate([part.sizes for part in extracted]))
        )
        distinct, n_total = np.unique(features, return_counts=True)
        indices = np.searchsorted(distinct, np.sort(features[is_toxic == 1]))
        n_toxic = np.bincount(indices, minlength=len(distinct))
        yield pa.record_batch(
            {"feature": distinct, "toxic": n_toxic, "clean": n_total - n_toxic}
        )


def _featurize_batches(batches: Batches, features: np.ndarray) -> Batches:
    for batch in slice_batches(batches):
        indices = _feature_indices(batch["text"], features)
        yield pa.record_batch({"label": batch["label"], "held": indices.pack()})


def _featurize_swaps(
    batches: Batches, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> Batches:
    """Yield the features each swap removes and adds. ``options`` counts the term's replacements."""
    term_hashes = np.sort(
        hash_strings(pa.array(chain.from_iterable(identity_terms), pa.string()))
    )

    def iter_feature_diffs() -> Iterator[dict]:
        for batch in slice_batches(batches):
            words = hash_words(batch["text"])
            mention_counts = words.where(
                lookup_sorted(term_hashes, words.values)[0]
            ).sizes
            for text in batch["text"].filter(mention_counts > 0).to_pylist():
                for sentence, counterfactuals in generate_counterfactuals(
                    text, identity_terms
                ):
                    indices = _feature_indices(
                        pa.array([sentence, *counterfactuals]), features
                    )
                    for i in range(1, len(indices)):
                        removed = np.setdiff1d(indices[0], indices[i]).tobytes()
                        added = np.setdiff1d(indices[i], indices[0]).tobytes()
                        yield {
                            "lost": removed,
                            "gained": added,
                            "options": len(counterfactuals),
                        }

    for diffs in batched(iter_feature_diffs(), 10_000):
        yield pa.RecordBatch.from_pylist(list(diffs))


def _train(
    examples: pa.Table, swaps: pa.Table, lifts: np.ndarray, fairness: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Features with higher lift get weaker L2 regularization."""
    indices, removed, added = (
        RaggedArray.unpack(column.combine_chunks(), np.int32)
        for column in (examples["held"], swaps["lost"], swaps["gained"])
    )
    labels = examples["label"].to_numpy()
    swap_weights = swaps["sentences"].to_numpy()
    weights, bias = np.zeros(len(lifts)), np.zeros(1)

    def compute_logits(rows: RaggedArray) -> np.ndarray:
        return RaggedArray(weights[rows.values], rows.bounds).sums()

    def sum_by_feature(rows: RaggedArray, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows.values, row_values.repeat(rows.sizes), len(weights))

    def compute_gradients() -> list[np.ndarray]:
        error = sigmoid(compute_logits(indices) + bias) - labels
        swap_grad = (
            2
            * fairness
            * swap_weights
            * (compute_logits(removed) - compute_logits(added))
        )
        pairing_grad = sum_by_feature(removed, swap_grad) - sum_by_feature(
            added, swap_grad
        )
        l2_grad = WEIGHT_DECAY * weights / lifts**2
        return [
            sum_by_feature(indices, error) + pairing_grad + l2_grad,
            error.sum(keepdims=True) + 0.1 * bias,
        ]

    optimize_adam([weights, bias], compute_gradients, STEPS, rate=0.3)
    return weights, float(bias[0])
