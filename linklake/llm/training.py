"""Shared utilities for training classifiers on a bounded sample."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.3


class Adam:
    """The Adam optimizer, with momentum and per-parameter step sizes (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float = 1e-8):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._floor = epsilon
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Update the parameters in place."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._floor)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))


def iter_minibatches(
    n_rows: int, size: int, n_steps: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each step's row indices and a learning rate multiplier that decays from 1 towards 0."""
    rng = np.random.default_rng(0)
    for step in range(n_steps):
        yield rng.choice(n_rows, min(size, n_rows), replace=False), 1 - step / n_steps


def collect_examples(
    examples: DataFrame,
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Collect a bounded sample's features, labels and normalized weights, sorted by `order`."""
    table = examples.select("order", "label", "weight", "features").toArrow()
    table = table.sort_by([("order", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy()
    weights = table["weight"].to_numpy()
    return (
        table["features"].combine_chunks(),
        labels,
        weights * len(weights) / (weights.sum() or 1),
    )


def with_scores(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if `score >= threshold`, else 0)."""
    predicted = (F.col("score") >= threshold).cast("int")
    return docs.withColumn("score", score).withColumn("predicted", predicted)
