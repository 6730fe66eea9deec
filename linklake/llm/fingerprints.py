"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

A text is treated as a bag of lowercase words weighted by term frequency. Each sample selects a term
and a quantized weight level, using gamma-distributed values that depend only on the term and the
sample index. Two texts produce the same sample with probability equal to their generalised Jaccard
similarity: the sum of the minimum weights over the sum of the maximum weights. Fingerprinting is a
map-only operation.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklake.llm.batches import RaggedArray, apply_sliced_udf, to_valid_utf8
from linklake.llm.terms import Tokens, count_terms, generate_random_bits, mix64

DEFAULT_SAMPLES = 64
# Each sample is stored as four hex digits, so different samples collide with probability 1/65,536.
_SAMPLE, _DIGITS = np.dtype(">u2"), 4
_TERMS_PER_BATCH = 512


def fingerprint(
    text: str | Column = "text", n_samples: int = DEFAULT_SAMPLES
) -> Column:
    """Return the fingerprint of each full text as a lowercase hex string.

    The result depends only on the words and their counts. A text without words, including a null or
    empty one, gets an all-zero fingerprint.
    """
    return apply_sliced_udf(
        partial(_fingerprint_batch, n_samples=n_samples), "string", to_valid_utf8(text)
    )


def with_fingerprints(docs: DataFrame, n_samples: int = DEFAULT_SAMPLES) -> DataFrame:
    """Add or replace `fingerprint`, computed from the full `text` (all zeros if it has no words).

    Other columns and duplicate rows are preserved. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text", n_samples))


def estimate_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints.

    Returns null if either fingerprint is null or their sample counts differ.
    """
    samples = (
        F.regexp_extract_all(side, F.lit("." * _DIGITS), 0) for side in (left, right)
    )
    matches = F.zip_with(*samples, lambda x, y: x == y)
    similarity = F.try_divide(
        F.size(F.array_remove(matches, False)) * _DIGITS, F.length(left)
    )
    return F.when(F.length(left) == F.length(right), similarity)


def _fingerprint_batch(texts: pa.Array, n_samples: int) -> pa.Array:
    words = Tokens.of(texts, lower=True, symbols=False).hashes()
    term_ids, hashes = pd.factorize(words.values)
    bags, counts = count_terms(RaggedArray(term_ids, words.offsets))
    # Most (term, count) pairs repeat across texts, so sample each distinct pair only once.
    pair_ids, pairs = pd.factorize(counts << 32 | bags.values)
    terms = hashes[pairs & 0xFFFFFFFF]
    keys, levels = _weighted_samples(terms, pairs >> 32, n_samples)

    samples = np.zeros((len(texts), n_samples), _SAMPLE)
    for row, bag in zip(
        samples, RaggedArray(pair_ids, bags.offsets).rows(), strict=True
    ):
        if len(bag):
            selected = bag[keys.take(bag, axis=0).argmin(axis=0)]
            row[:] = (
                mix64(terms[selected] + levels[selected, np.arange(n_samples)]) >> 48
            )
    return pa.array([row.tobytes().hex() for row in samples], pa.string())


def _weighted_samples(
    terms: np.ndarray, weights: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MinHash key and the quantized weight level for each term and sample."""
    keys = np.empty((len(terms), n_samples), np.float32)
    levels = np.empty((len(terms), n_samples), np.uint32)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        batch = slice(start, start + _TERMS_PER_BATCH)
        uniform = _seeded_uniform(terms[batch], 5, n_samples)
        # The negative log of the product of two uniform variates follows Gamma(2, 1).
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(log_weights[batch] / step + uniform[4])
        keys[batch], levels[batch] = (
            np.log(scale) - step * (level - uniform[4] + 1),
            level,
        )
    return keys, levels


def _seeded_uniform(seeds: np.ndarray, n_arrays: int, n_columns: int) -> np.ndarray:
    """Return `n_arrays` arrays of uniform values in the open interval (0, 1), one row per seed."""
    bits = generate_random_bits(seeds, (n_arrays * n_columns + 1) // 2).view(np.uint32)
    uniform = ((bits[:, : n_arrays * n_columns] >> 8) | 1).view(np.int32).astype(
        np.float32
    ) / 2**24
    return uniform.reshape(len(seeds), n_arrays, n_columns).swapaxes(0, 1)
