"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector. A text's log-odds are the sum of its terms'
weights plus the pairwise inner products of their vectors. Unlike a linear model, these interactions
can capture terms that are toxic together but harmless apart, such as an insult and the name of a
group. The interaction term is computed in linear time from the sum of the vectors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.common.scratch import materialize_counted
from linklake.llm.arrays import load_arrays, save_arrays
from linklake.llm.batches import RaggedArray, apply_sliced_udf, to_valid_utf8
from linklake.llm.sampling import sample_labelled_examples
from linklake.llm.terms import Tokens, count_terms, bucketize_hashes
from linklake.llm.training import (
    DEFAULT_THRESHOLD,
    Adam,
    collect_examples,
    iter_minibatches,
    sigmoid,
    with_scores,
)

_HASH_BITS = 31
# Word prefixes are also used as terms, so that unseen inflections of an insult are recognised.
_STEM_LENGTHS = (4, 5, 6, 7)
_STEPS, _BATCH = 300, 128
_RATE, _SPARSITY, _FLOOR = 0.2, 2e-5, 1e-2
_PAIR_RATE, _PAIR_DECAY = 0.05, 1e-3
_SATURATED_LOGIT = 40.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model of binary term features with a `bias`, linear `weights` and latent `factors`.

    A row's pairwise interactions are divided by its term count so they don't dominate long texts.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: RaggedArray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        prior: np.ndarray,
        rank: int,
    ) -> Self:
        """Minimise the log loss. Terms with a higher `prior` have less regularized weights."""
        factors = (
            np.random.default_rng(0)
            .normal(0, 0.02, (len(prior), rank))
            .astype(np.float32)
        )
        positive_rate = np.average(labels, weights=sample_weights)
        model = cls(
            np.log([positive_rate / (1 - positive_rate)]), np.zeros(len(prior)), factors
        )
        unscaled_weights = np.zeros(len(prior))
        linear_opt = Adam([model.bias, unscaled_weights], _FLOOR)
        factor_opt = Adam([factors], _FLOOR / 10)
        for indices, lr_scale in iter_minibatches(len(labels), _BATCH, _STEPS):
            batch = rows.take(indices)
            logits, factor_sums = model._forward(batch)
            errors = (
                (sigmoid(logits) - labels[indices])
                * sample_weights[indices]
                / len(indices)
            )
            weight_grad, factor_grad = model._gradients(batch, errors, factor_sums)
            l1_grad = _SPARSITY * np.sign(unscaled_weights)
            linear_opt.step(
                [errors.sum(keepdims=True), weight_grad * prior + l1_grad],
                _RATE * lr_scale,
            )
            factor_opt.step(
                [factor_grad + _PAIR_DECAY * factors], _PAIR_RATE * lr_scale
            )
            np.multiply(unscaled_weights, prior, out=model.weights)
        return model

    def probabilities(self, rows: RaggedArray) -> np.ndarray:
        return sigmoid(self._forward(rows)[0])

    def _forward(self, rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.factors.take(rows.values, axis=0)
        factor_sums = rows.sums(vectors)
        squared_norms = rows.sums(np.einsum("tf,tf->t", vectors, vectors))
        interactions = (
            ((factor_sums * factor_sums).sum(axis=1) - squared_norms)
            / 2
            / np.maximum(rows.lengths, 1)
        )
        return (
            self.bias + rows.sums(self.weights[rows.values]) + interactions,
            factor_sums,
        )

    def _gradients(
        self, rows: RaggedArray, errors: np.ndarray, factor_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms = rows.values.astype(np.intp)
        lengths = rows.lengths

        def sum_by_term(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(terms, np.repeat(row_values, lengths), len(self.weights))

        interaction_errors = errors / np.maximum(lengths, 1)
        factor_grad = (
            self.factors * -sum_by_term(interaction_errors).astype(np.float32)[:, None]
        )
        for factor in range(factor_sums.shape[1]):
            factor_grad[:, factor] += sum_by_term(
                interaction_errors * factor_sums[:, factor]
            )
        return sum_by_term(errors), factor_grad


@dataclass(frozen=True)
class ToxicityClassifier:
    """Predicts the probability that a text is labelled toxic.

    A null or empty text has no terms, so its score depends only on the bias. A classifier trained
    on a single class predicts that label for every text, and one trained on no data predicts 0.
    """

    vocabulary: pd.Index
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 16_000,
        max_terms: int = 10_000_000,
        max_vocabulary: int = 65_536,
        rank: int = 8,
    ) -> Self:
        """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`), where 1 is toxic.

        Uses at most `max_examples` labelled documents (see `sample_labelled_examples`), without
        truncation. If they have more than `max_terms` terms in total, the documents are downsampled
        to about that many terms. The vocabulary is the `max_vocabulary` most frequent terms in the
        toxic documents. `rank` is the latent dimension; 0 gives a linear model.
        """
        terms = apply_sliced_udf(
            lambda texts: hash_terms(texts).to_lists(), "array<int>", to_valid_utf8()
        )
        examples, totals = materialize_counted(
            sample_labelled_examples(docs, labels, terms, max_examples),
            n_terms=F.sum(F.size("features")),
        )
        downsampled = examples.where(
            F.col("order") < max_terms / (totals["n_terms"] or 1)
        )
        features, targets, sample_weights = collect_examples(downsampled)
        rows = RaggedArray.of_lists(features)
        return cls._of_examples(rows, targets, sample_weights, max_vocabulary, rank)

    @classmethod
    def load(cls, folder: str) -> Self:
        """Load a classifier written by `save`."""
        arrays = load_arrays(folder)
        return cls(pd.Index(arrays.pop("vocabulary")), FactorizationMachine(**arrays))

    def save(self, folder: str) -> None:
        """Save the classifier for later runs."""
        save_arrays(folder, vocabulary=self.vocabulary.to_numpy(), **vars(self.machine))

    def score(self, text: str | Column = "text") -> Column:
        """Score each full text. Identical texts get identical scores."""
        return apply_sliced_udf(self._scores, "double", to_valid_utf8(text))

    def classify(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add or replace the `score` and `predicted` columns based on each row's `text`.

        Other columns and duplicate rows are preserved. Empty input produces empty output.
        """
        return with_scores(docs, self.score(), threshold)

    @classmethod
    def _of_examples(
        cls,
        terms: RaggedArray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        max_vocabulary: int,
        rank: int,
    ) -> Self:
        if len(np.unique(labels)) < 2:
            bias = np.array([_SATURATED_LOGIT if labels.any() else -_SATURATED_LOGIT])
            constant_model = FactorizationMachine(
                bias, np.zeros(0), np.zeros((0, rank), np.float32)
            )
            return cls(pd.Index([], np.int32), constant_model)

        toxic_mask = np.repeat(labels == 1, terms.lengths)
        hashes, toxic_counts = np.unique(terms.values[toxic_mask], return_counts=True)
        top_indices = np.argsort(-toxic_counts, kind="stable")[:max_vocabulary]
        vocabulary = pd.Index(hashes[top_indices])
        toxic_counts = toxic_counts[top_indices]
        rows = _to_vocabulary_indices(terms, vocabulary)
        clean_counts = (
            np.bincount(rows.values, minlength=len(vocabulary)) - toxic_counts
        )
        prior = _log_odds_lower_bound(
            toxic_counts, labels.sum(), clean_counts, (1 - labels).sum()
        )
        return cls(
            vocabulary,
            FactorizationMachine.fit(rows, labels, sample_weights, prior, rank),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(
                _to_vocabulary_indices(hash_terms(texts), self.vocabulary)
            )
        )


def hash_terms(texts: pa.Array) -> RaggedArray:
    """Return the distinct hashes of each text's lowercased words and their stems."""
    tokens = Tokens.of(texts, lower=True, symbols=False)
    hash_matrix = np.stack(
        [tokens.hashes(length).values for length in (None, *_STEM_LENGTHS)], axis=1
    )
    hashes = RaggedArray(hash_matrix.ravel(), tokens.offsets * hash_matrix.shape[1])
    return count_terms(bucketize_hashes(hashes, _HASH_BITS))[0]


def _to_vocabulary_indices(terms: RaggedArray, vocabulary: pd.Index) -> RaggedArray:
    """Map terms to vocabulary indices. Out-of-vocabulary terms have no effect and are dropped."""
    indices = vocabulary.get_indexer(terms.values).astype(np.int32)
    return RaggedArray(indices, terms.offsets).where(indices >= 0)


def _log_odds_lower_bound(
    toxic_counts: np.ndarray, n_toxic: int, clean_counts: np.ndarray, n_clean: int
) -> np.ndarray:
    """Return each term's absolute log odds ratio minus two standard errors, clipped at 0.

    Weights are scaled by this (following Wang and Manning, 2012) so that, with few examples, the
    model doesn't overfit to the thousands of rare words that occur in toxic texts by chance.
    """
    contingency = (
        np.array(
            [toxic_counts, n_clean - clean_counts, clean_counts, n_toxic - toxic_counts]
        )
        + 0.5
    )
    log_odds_ratio = np.log(
        contingency[0] * contingency[1] / (contingency[2] * contingency[3])
    )
    return np.maximum(
        np.abs(log_odds_ratio) - 2 * np.sqrt((1 / contingency).sum(axis=0)), 0
    )
