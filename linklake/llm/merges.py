"""Vectorized byte-pair encoding (BPE) merges over contiguous rank arrays.

Each short word is a row in two arrays: its tokens, and the merge rank of each adjacent pair.
Each iteration merges the lowest-rank pair in every row and recomputes only the two neighbouring
ranks. The rows, now one token shorter, are then batched with the words of that length.
"""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from linklake.llm.batches import RaggedArray

UNUSED = -1
_NO_MERGE = np.iinfo(np.uint32).max
# Repeated scans take quadratic time, so longer words use an equivalent heap-based algorithm.
_MAX_SHORT_WORD_LENGTH = 128


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: token id `pairs` in rank order, with their merged token ids in `products`."""

    pairs: pd.Index
    products: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Self:
        """Build from `(left, right, merged_id)` in rank order. Duplicate pairs keep the last entry."""
        left, right, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        pairs = pd.Index(_pack_pair(left, right))
        is_last = ~pairs.duplicated(keep="last")
        return cls(pairs[is_last], merged_ids[is_last])

    def apply(self, words: RaggedArray) -> np.ndarray:
        """Return a flat array of merged tokens, padding each word to its input length with `UNUSED`."""
        output = np.full(len(words.values), UNUSED, np.int32)
        self._merge_short(words, output)
        if len(long_indices := np.flatnonzero(words.lengths > _MAX_SHORT_WORD_LENGTH)):
            rank_by_pair = dict(
                zip(self.pairs.tolist(), range(len(self.pairs)), strict=True)
            )
            for start, word in zip(
                words.offsets[long_indices],
                words.take(long_indices).rows(),
                strict=True,
            ):
                tokens = self._merge_long(word.tolist(), rank_by_pair)
                output[start : start + len(tokens)] = tokens
        return output

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Unknown pairs get index -1, which wraps to `_NO_MERGE` when cast to uint32.
        positions = self.pairs.get_indexer(_pack_pair(left, right).ravel())
        return positions.astype(np.uint32).reshape(left.shape)

    def _merge_short(self, words: RaggedArray, output: np.ndarray) -> None:
        lengths = words.lengths
        pending_batches = []
        for width in range(
            lengths.max(initial=0, where=lengths <= _MAX_SHORT_WORD_LENGTH), 0, -1
        ):
            starts = words.offsets[:-1][lengths == width]
            # Pad both ends with a sentinel so every real token has two neighbours.
            tokens = np.full((len(starts), width + 2), UNUSED, np.int32)
            tokens[:, 1:-1] = words.values[starts[:, None] + np.arange(width)]
            new_batch = starts, tokens, self._ranks(tokens[:, :-1], tokens[:, 1:])
            starts, tokens, ranks = map(
                np.concatenate, zip(new_batch, *pending_batches, strict=True)
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            output[starts[~can_merge, None] + np.arange(width)] = tokens[
                ~can_merge, 1:-1
            ]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 2) != merge_pos[:, None]
            )
            tokens = tokens[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            rows = np.arange(len(tokens))
            merge_pos = merge_pos[can_merge]
            merged_ids = self.products[min_ranks[can_merge]]
            tokens[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._ranks(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._ranks(
                merged_ids, tokens[rows, merge_pos + 1]
            )
            pending_batches = [(starts[can_merge], tokens, ranks)]

    def _merge_long(self, word: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        tokens = [UNUSED, *word, UNUSED]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int]] = []

        def get_rank(pos: int) -> int | None:
            return rank_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self.products[rank]), UNUSED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token != UNUSED]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
