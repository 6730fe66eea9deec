"""Vectorized tokenization and token hashing, with no per-token Python loops."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import regex

from linklake.llm.batches import RaggedArray, as_objects

_SPACE, _SYMBOL, _LETTER, _IDEOGRAPH = range(4)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def _build_char_type_table() -> np.ndarray:
    """Map code points in the first four Unicode planes to types. Higher ones count as symbols."""
    all_chars = "".join(map(chr, range(0x40000)))
    char_types = np.full(len(all_chars), _SYMBOL, np.uint8)
    unspaced_scripts = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+"
    for char_type, pattern in (
        (_SPACE, r"\s+"),
        (_LETTER, r"\w+"),
        (_IDEOGRAPH, unspaced_scripts),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_types[match.start() : match.end()] = char_type
    return char_types


_CHAR_TYPES = _build_char_type_table()


@dataclass(frozen=True)
class Tokens:
    """The ordered tokens (words and runs of symbols) of a batch of texts.

    In scripts written without spaces, each character is a word. A polynomial prefix hash is
    computed once over all characters, so hashing any token or stem takes constant time.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    running_hash: np.ndarray
    unshift: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool, symbols: bool) -> Self:
        """Tokenize `texts`, lowercasing if `lower` and keeping symbol tokens only if `symbols`."""
        strings = (
            [text.lower() for text in as_objects(texts)] if lower else as_objects(texts)
        )
        code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
        types = _CHAR_TYPES.take(code_points, mode="clip")
        boundaries = (
            np.flatnonzero((types[1:] != types[:-1]) | (types[1:] == _IDEOGRAPH)) + 1
        )
        is_token = types[boundaries[:-1]] >= (_SYMBOL if symbols else _LETTER)
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in strings)])

        inverse_powers = _compute_powers(_HASH_BASE_INVERSE, len(code_points))[starts]
        running_hash = _compute_powers(_HASH_BASE, len(code_points))
        running_hash *= code_points + 1
        np.cumsum(running_hash, out=running_hash)
        return cls(
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            running_hash,
            inverse_powers,
        )

    def hashes(self, max_length: int | None = None) -> RaggedArray:
        """Return each text's 64-bit token hashes, truncating tokens to `max_length` if given."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        shifted_hashes = (
            self.running_hash[ends - 1] - self.running_hash[self.starts - 1]
        )
        return RaggedArray(mix64(shifted_hashes * self.unshift), self.offsets)


def bucketize_hashes(hashes: RaggedArray, bits: int) -> RaggedArray:
    """Map hashes to `2 ** bits` buckets using their most significant bits."""
    return RaggedArray((hashes.values >> (64 - bits)).astype(np.int32), hashes.offsets)


def count_terms(terms: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct terms and their frequencies. Terms must be 31-bit integers."""
    keys, counts = np.unique(terms.owners() << 32 | terms.values, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(terms.offsets)) << 32)
    return RaggedArray(keys.astype(np.int32), offsets), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def generate_random_bits(seeds: np.ndarray, n_values: int) -> np.ndarray:
    """Return a row of the first `n_values` SplitMix64 outputs for each unsigned 64-bit seed."""
    return mix64(
        seeds[:, None] + np.arange(1, n_values + 1, dtype=np.uint64) * _HASH_BASE
    )


def _compute_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    return np.cumprod(powers, out=powers)
