"""A quality classifier: pooled word vectors, a two-layer network and a calibrated probability.

Word vectors are trained unsupervised on all documents. The network is trained on a bounded sample
of labelled documents. Scoring is map-only, and the model size doesn't grow with the corpus.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.llm.arrays import load_arrays, save_arrays
from linklake.llm.batches import RaggedArray, apply_sliced_udf, to_valid_utf8
from linklake.llm.sampling import sample_labelled_examples
from linklake.llm.training import (
    DEFAULT_THRESHOLD,
    Adam,
    collect_examples,
    iter_minibatches,
    sigmoid,
    with_scores,
)
from linklake.llm.word_vectors import WordVectors

_HIDDEN_SIZE = 32
_STEPS = 3000
_BATCH = 256
_RATE = 0.02
_DECAY = 1e-4
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class MLP:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        target_std: np.ndarray,
    ) -> Self:
        """Minimise the weighted log loss, with each feature scaled to its `target_std`."""
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_SIZE))
        output_weights = rng.normal(0, _HIDDEN_SIZE**-0.5, _HIDDEN_SIZE)
        parameters = hidden_weights, np.zeros(_HIDDEN_SIZE), output_weights, np.zeros(1)
        network = cls(
            inputs.mean(axis=0), (inputs.std(axis=0) + 1e-3) / target_std, *parameters
        )
        optimizer = Adam(parameters)
        for batch, lr_scale in iter_minibatches(len(labels), _BATCH, _STEPS):
            standardized, hidden, logits = network._forward(inputs[batch])
            logit_grads = (
                (sigmoid(logits) - labels[batch]) * weights[batch] / len(batch)
            )
            hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
            gradients = (
                standardized.T @ hidden_grads + _DECAY * hidden_weights,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads + _DECAY * output_weights,
                logit_grads.sum(keepdims=True),
            )
            optimizer.step(gradients, _RATE * lr_scale)
        return network

    def calibrated(
        self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Self:
        """Return the network with the temperature that minimises log loss on held-out examples.

        Labels are smoothed with one pseudo-count of the opposite class (Platt, 1999). Otherwise,
        a perfectly classified set would drive the temperature to zero.
        """
        if not len(labels):
            return self
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        logits = self._forward(inputs)[-1] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits) @ weights
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(inputs)[-1] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Unlike matmul, `einsum` rounds each row the same way regardless of the rest of the batch.
        standardized = ((inputs - self.center) / self.scale).astype(np.float64)
        hidden = (
            np.einsum("ri,ih->rh", standardized, self.hidden_weights) + self.hidden_bias
        )
        hidden = np.maximum(hidden, 0)
        logits = np.einsum("rh,h->r", hidden, self.output_weights) + self.output_bias
        return standardized, hidden, logits


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text is labelled good.

    Null, empty and blank texts score 0. If the training data lacks either class, `network` is None
    and all other texts get the only label seen, or 1 if there were no labels.
    """

    vectors: WordVectors
    network: MLP | None
    only_label: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        vector_bits: int = 16,
    ) -> Self:
        """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`), where 1 means good.

        Uses at most `max_examples` labelled documents (see `sample_labelled_examples`), holding out
        a fifth of each class for calibration. Tokens are hashed to `2 ** vector_bits` word
        vectors.
        """
        vectors = WordVectors.learn(docs, vector_bits)

        def pool_batch(texts: pa.Array) -> pa.Array:
            lengths = np.full(len(texts), vectors.n_pooled)
            return RaggedArray.of_lengths(
                vectors.pool(texts).ravel(), lengths
            ).to_lists()

        features = apply_sliced_udf(pool_batch, "array<float>", to_valid_utf8())
        examples = sample_labelled_examples(docs, labels, features, max_examples)
        pooled, targets, weights = collect_examples(examples)
        if len(classes := np.unique(targets)) < 2:
            return cls(vectors, None, *classes.tolist())

        inputs = pooled.flatten().to_numpy().reshape(len(targets), -1)
        rank_in_class = np.where(
            targets == 1, np.cumsum(targets), np.cumsum(1 - targets)
        )
        is_train = rank_in_class % _CALIBRATION_STRIDE != 0
        # Scale the many mean-pooled features to the same total variance as the few dispersion ones.
        embedding_dim = vectors.table.shape[1]
        target_std = np.ones(vectors.n_pooled)
        target_std[:embedding_dim] = (vectors.n_pooled / embedding_dim - 1) ** 0.5
        network = MLP.fit(
            inputs[is_train], targets[is_train], weights[is_train], target_std
        )
        return cls(
            vectors,
            network.calibrated(
                inputs[~is_train], targets[~is_train], weights[~is_train]
            ),
        )

    @classmethod
    def load(cls, folder: str) -> Self:
        """Load a classifier written by `save`."""
        arrays = load_arrays(folder)
        vectors = WordVectors(arrays.pop("table"))
        only_label = float(arrays.pop("only_label"))
        return cls(vectors, MLP(**arrays) if arrays else None, only_label)

    def save(self, folder: str) -> None:
        """Save the classifier for later runs."""
        network_params = vars(self.network) if self.network else {}
        save_arrays(
            folder,
            table=self.vectors.table,
            only_label=self.only_label,
            **network_params,
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return a column with the score of each full text. Equal texts get equal scores."""
        return apply_sliced_udf(self._scores, "double", to_valid_utf8(text))

    def classify(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add or overwrite the `score` and `predicted` columns based on each row's `text`.

        Other columns and duplicate rows are preserved, and empty input produces empty output.
        """
        return with_scores(docs, self.score(), threshold)

    def keep_good(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows whose `text` scores at least `threshold`, unchanged."""
        return docs.where(self.score() >= F.lit(threshold))

    def _scores(self, texts: pa.Array) -> pa.Array:
        pooled = self.vectors.pool(texts)
        scores = self.network.probabilities(pooled) if self.network else self.only_label
        return pa.array(np.where(pooled.any(axis=1), scores, 0.0))
