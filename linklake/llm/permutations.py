"""Encode vectors as ordered lists of their nearest pivots, and build inverted indexes on them."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from linklake.llm.batches import RaggedArray, slice_ranges

_DUPLICATE_COSINE_THRESHOLD = 1 - 1e-4


@dataclass(frozen=True)
class Pivots:
    """Reference unit vectors that other vectors are compared with by cosine similarity."""

    directions: np.ndarray

    @classmethod
    def choose(cls, sample: np.ndarray, n_pivots: int) -> Self:
        """Select up to `n_pivots` distinct pivots from `sample` by farthest-first traversal."""
        candidates = _l2_normalize(sample)
        max_similarity = np.full(len(sample), -1.0, np.float32)
        selected = []
        while (
            len(selected) < n_pivots
            and max_similarity.min(initial=1) < _DUPLICATE_COSINE_THRESHOLD
        ):
            selected.append(max_similarity.argmin())
            np.maximum(
                max_similarity,
                candidates @ candidates[selected[-1]],
                out=max_similarity,
            )
        return cls(candidates[selected])

    def __len__(self) -> int:
        return len(self.directions)

    @property
    def dimensions(self) -> int:
        return self.directions.shape[1]

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the indices of each vector's `n` nearest pivots, nearest first."""
        n = min(n, len(self))
        nearest = np.empty((len(vectors), n), np.int32)
        for batch in slice_ranges(np.full(len(vectors), len(self))):
            distances = -(_l2_normalize(vectors[batch]) @ self.directions.T)
            top_n = np.argpartition(distances, n - 1)[:, :n]
            order = np.take_along_axis(distances, top_n, 1).argsort(kind="stable")
            nearest[batch] = np.take_along_axis(top_n, order, 1)
        return nearest


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists that map each pivot to the vectors that list it and its rank in each list."""

    postings: RaggedArray
    n_vectors: int
    prefix: int

    @classmethod
    def of(cls, pivot_lists: np.ndarray, n_pivots: int) -> Self:
        """Index each vector under every pivot in its row of `pivot_lists`."""
        flat_indices = pivot_lists.argsort(axis=None, kind="stable").astype(np.int32)
        lengths = np.bincount(pivot_lists.ravel(), minlength=n_pivots)
        return cls(RaggedArray.of_lengths(flat_indices, lengths), *pivot_lists.shape)

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance from `query_pivots` to each vector's pivot list.

        The distance is the sum of absolute rank differences over all pivots, where a pivot missing
        from a list ranks just past its end. Disjoint lists have the maximum distance, and each
        shared pivot reduces it, so only the posting lists of `query_pivots` are read.
        """
        postings = self.postings.take(query_pivots)
        vector_indices, ranks = np.divmod(postings.values, self.prefix)
        reductions = 2 * (self.prefix - np.maximum(ranks, postings.owners()))
        return self.prefix * (self.prefix + 1) - np.bincount(
            vector_indices, reductions, self.n_vectors
        )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to a float64 matrix, truncating or zero-padding rows to `dimensions`."""
    is_chunked = isinstance(vectors, pa.ChunkedArray)
    rows = RaggedArray.of_lists(vectors.combine_chunks() if is_chunked else vectors)
    matrix = np.zeros((len(vectors), rows.lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix[:, :dimensions]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest component first so that squaring doesn't overflow or underflow.
    max_abs = np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    scaled = vectors / max_abs
    norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return (scaled / norms).astype(np.float32)
