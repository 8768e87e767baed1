"""Shared text classifier utilities: the Adam optimizer and batch inference."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, slice_batches
from onefold.llm.corpus import prepare_texts

register_pickle_by_value(__name__)


class TextModel(Protocol):
    """A fitted classifier that is small enough to serialize with every task."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the positive class (label 1) for each text."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``rate`` to 0.
    """
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, num_steps + 1):
        step_size = (
            rate * (1 - step / num_steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def score_documents(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` in [0, 1] based only on its full text.

    Null text is scored as an empty string. Rows with a null id are ignored, and documents are
    deduplicated by id.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            scores = model.probabilities(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return prepare_texts(docs).mapInArrow(score_batches, "doc_id long, score double")
