"""Quality classifier using pooled word vectors, a two-layer network and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, RaggedArray, slice_batches
from onefold.llm.corpus import (
    sample_labelled_texts,
    materialize_for_join,
    prepare_texts,
    deduplicate_by_key,
)
from onefold.llm.fitting import optimize_adam, score_documents, sigmoid
from onefold.llm.random_indexing import (
    POOLED_DIMENSIONS,
    WordVectors,
    learn_word_vectors,
)

register_pickle_by_value(__name__)

HIDDEN_UNITS = 48
STEPS = 4000
BATCH_ROWS = 128
# L2 regularization (the prior precision of the weights). Its effect shrinks with more examples.
WEIGHT_DECAY = 1.0
# Every Nth example is held out from training and used to fit the temperature.
CALIBRATION_EVERY = 5
_MAX_Z_SCORE = 8


@dataclass(frozen=True)
class Network:
    """Feed-forward network with standardized inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and logit for each row."""
        inputs = ((features - self.centre) / self.scale).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is about 8 MB regardless of the corpus."""

    vectors: WordVectors
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        *_, logits = self.network.forward(self.vectors.pool(texts))
        return sigmoid(logits / self.temperature).round(9)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Fit word vectors on all documents and the network on up to ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and a ``label`` of 1 for high quality or 0 for low. Null, conflicting
    and orphaned labels are ignored. If there are no labels, every text scores 0.5.
    """
    texts = prepare_texts(docs)
    vectors = learn_word_vectors(texts)
    features, targets = _collect_examples(
        sample_labelled_texts(texts, labels, max_examples), vectors
    )
    pa.default_memory_pool().release_unused()
    is_held_out = np.arange(1, len(targets) + 1) % CALIBRATION_EVERY == 0
    network = train_network(features[~is_held_out], targets[~is_held_out])
    *_, logits = network.forward(features[is_held_out])
    return QualityModel(vectors, network, fit_temperature(logits, targets[is_held_out]))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the full rows of documents scoring at least ``min_score``, deduplicated by id."""
    rejected_ids = (
        score_documents(docs, model).where(col("score") < min_score).select("doc_id")
    )
    return deduplicate_by_key(docs).join(
        materialize_for_join(rejected_ids), "doc_id", "left_anti"
    )


def train_network(features: np.ndarray, targets: np.ndarray) -> Network:
    """Train the network by minimizing cross-entropy on mini-batches, using a fixed seed."""
    rng = np.random.default_rng(0)
    num_examples, num_features = features.shape
    scaling_data = features if num_examples else np.zeros((1, num_features))
    network = Network(
        centre=scaling_data.mean(axis=0, dtype=np.float64),
        scale=scaling_data.std(axis=0, dtype=np.float64) + 1e-3,
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(num_examples, size=BATCH_ROWS)
        inputs, hidden, logits = network.forward(features[batch_indices])
        error = (sigmoid(logits) - targets[batch_indices]) / BATCH_ROWS
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_error
            + WEIGHT_DECAY / num_examples * network.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + WEIGHT_DECAY / num_examples * network.output_weights,
            error.sum(keepdims=True),
        ]

    if num_examples:
        hidden_layer = [network.hidden_weights, network.hidden_bias]
        output_layer = [network.output_weights, network.output_bias]
        optimize_adam(hidden_layer + output_layer, compute_gradients, STEPS, rate=0.01)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy on held-out logits (Guo et al., 2017).

    Applies Platt's target smoothing so that a small, perfectly classified sample does not produce
    overconfident scores.
    """
    num_pos = targets.sum()
    num_neg = (1 - targets).sum()
    soft_targets = np.where(
        targets == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - soft_targets * logits / temperature
        )

    return float(min([1.0, *np.geomspace(0.1, 10, 201)], key=loss))


def _collect_examples(
    sample: DataFrame, vectors: WordVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels, sorted by label and id hash to be independent of partitioning."""
    featurize = partial(_featurize_batches, vectors=vectors)
    examples = sample.mapInArrow(featurize, "doc_id long, label int, pool binary")
    examples = examples.withColumn("lot", xxhash64("doc_id")).toArrow()
    labels = examples["label"].to_numpy()
    ranks = np.argsort(np.lexsort([examples["lot"].to_numpy(), labels]))
    features = np.empty((len(labels), POOLED_DIMENSIONS), np.float32)
    for rank, pooled in zip(ranks, examples["pool"]):
        features[rank] = np.frombuffer(pooled.as_buffer(), np.float32)
    return features, np.sort(labels)


def _featurize_batches(batches: Batches, vectors: WordVectors) -> Batches:
    for batch in slice_batches(batches):
        sizes = np.full(len(batch), POOLED_DIMENSIONS)
        features = RaggedArray.from_sizes(vectors.pool(batch["text"]).ravel(), sizes)
        yield batch.select(["doc_id", "label"]).append_column("pool", features.pack())
