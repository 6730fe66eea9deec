"""Word vectors trained with random indexing (Kanerva, Kristoferson and Holst, 2000).

Every token has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbouring tokens over the whole corpus. Integer addition is order-independent, so
a single pass suffices and the result doesn't depend on how the corpus is partitioned.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linklake.llm.batches import RaggedArray, as_objects, iter_slices, to_valid_utf8
from linklake.llm.terms import Tokens, bucketize_hashes, generate_random_bits

_SIGNS = (1, -1, 1, -1)
_N_BLOCKS = 1024
_BLOCK_SCHEMA = "block int, sums binary"
# Weight of a token's own index vector in its embedding, to separate tokens with similar contexts.
_SELF_WEIGHT = 0.5


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with a unit vector per hashed token. Its size is corpus-independent.

    Tokens are case-sensitive, and runs of symbols count as tokens.
    """

    table: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, bits: int = 16, dimensions: int = 64, window: int = 2
    ) -> Self:
        """Learn `2 ** bits` vectors from the full `text` of every row; `bits` must be at least 10.

        Each task computes partial sums for its partition, which are then merged by block.
        """
        sum_partition = partial(
            _compute_context_sums, bits=bits, dimensions=dimensions, window=window
        )
        partial_sums = docs.select(to_valid_utf8()).mapInArrow(
            sum_partition, _BLOCK_SCHEMA
        )
        contexts = np.zeros((1 << bits, dimensions), np.float32)
        blocks = contexts.reshape(_N_BLOCKS, -1)
        for block, sums in (
            partial_sums.groupBy("block")
            .applyInArrow(_merge_block_sums, _BLOCK_SCHEMA)
            .collect()
        ):
            blocks[block] = _decompress_sums(sums)

        # Frequent neighbours bias all contexts in one direction. Project it out to separate tokens.
        mean_direction = _l2_normalize(contexts.sum(axis=0, dtype=np.float64)).astype(
            np.float32
        )
        contexts -= np.outer(contexts @ mean_direction, mean_direction)
        table = _l2_normalize(contexts)
        for sign, dim_indices in zip(
            _SIGNS, _build_index_vectors(bits, dimensions), strict=True
        ):
            table[np.arange(len(table)), dim_indices] += (
                sign * _SELF_WEIGHT / len(_SIGNS) ** 0.5
            )
        return cls(_l2_normalize(table))

    @property
    def n_pooled(self) -> int:
        """The number of features that `pool` returns per text."""
        return self.table.shape[1] + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its mean-pooled token vectors and four summary statistics.

        The statistics are the mean cosine similarity of adjacent tokens, the mean of its eighth
        power (which indicates repetition), the norm of the mean vector, and the log token count.
        A text without tokens gets a row of zeros.
        """
        tokens = _hash_tokens_to_buckets(texts, len(self.table).bit_length() - 1)
        pooled = np.zeros((len(texts), self.n_pooled), np.float32)
        for row, buckets in zip(pooled, tokens.rows(), strict=True):
            if len(buckets):
                row[:-2] = self._sums(buckets) / len(buckets)
                row[-2:] = np.linalg.norm(row[:-4]), np.log1p(len(buckets))
        return pooled

    def _sums(self, buckets: np.ndarray, chunk_size: int = 4096) -> np.ndarray:
        sums = np.zeros(self.table.shape[1] + 2)
        for start in range(0, len(buckets), chunk_size):
            vectors = self.table.take(buckets[start : start + chunk_size + 1], axis=0)
            cosines = np.einsum("td,td->t", vectors[:-1], vectors[1:])
            sums[:-2] += vectors[:chunk_size].sum(axis=0)
            sums[-2:] += cosines.sum(), np.square(np.square(np.square(cosines))).sum()
        return sums


def _hash_tokens_to_buckets(texts: pa.Array, bits: int) -> RaggedArray:
    return bucketize_hashes(Tokens.of(texts, lower=False, symbols=True).hashes(), bits)


def _build_index_vectors(bits: int, dimensions: int) -> np.ndarray:
    """Return the dimension assigned to each entry of `_SIGNS` in every token's index vector."""
    random_bits = generate_random_bits(
        np.arange(1 << bits, dtype=np.uint64), len(_SIGNS)
    )
    return np.ascontiguousarray((random_bits % dimensions).T, np.int16)


def _compute_context_sums(
    batches: Iterator[pa.RecordBatch], bits: int, dimensions: int, window: int
) -> Iterator[pa.RecordBatch]:
    index_vectors = _build_index_vectors(bits, dimensions)
    sums = np.zeros(dimensions << bits, np.int64)
    for texts in (chunk for batch in batches for chunk in iter_slices(batch[0])):
        tokens = _hash_tokens_to_buckets(texts, bits)
        text_indices = tokens.owners()
        buckets = tokens.values.astype(np.intp)
        for distance in range(1, window + 1):
            is_same_text = text_indices[:-distance] == text_indices[distance:]
            left = buckets[:-distance][is_same_text]
            right = buckets[distance:][is_same_text]
            for row_offsets, neighbours in (
                (left * dimensions, right),
                (right * dimensions, left),
            ):
                for sign, dim_indices in zip(_SIGNS, index_vectors, strict=True):
                    np.add.at(sums, row_offsets + dim_indices[neighbours], sign)
    blocks = sums.reshape(_N_BLOCKS, -1)
    nonzero_blocks = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    compressed = pa.array(
        [_compress_sums(blocks[block]) for block in nonzero_blocks], pa.binary()
    )
    yield pa.record_batch({"block": nonzero_blocks, "sums": compressed})


def _merge_block_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        _decompress_sums(sums)
        for batch in batches
        for sums in as_objects(batch["sums"])
    )
    yield pa.record_batch({"block": pa.array(key), "sums": [_compress_sums(total)]})


def _compress_sums(sums: np.ndarray) -> bytes:
    """Zigzag-encode and compress sums. Bytes are grouped by significance as most sums are small."""
    zigzag = (sums << 1 ^ sums >> 63).astype("<i8")
    return zlib.compress(zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_sums(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(8, -1)
    zigzag = np.frombuffer(byte_planes.T.tobytes(), "<i8")
    return zigzag >> 1 ^ -(zigzag & 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
