"""Column functions that process texts in slices of about 1 MB, without splitting any text."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise, starmap
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICE_SIZE = 1 << 20


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row `n` is `values[offsets[n]:offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray, fill_value: int = 0) -> Self:
        """Build from a list array with no null rows, replacing null elements with `fill_value`."""
        values = lists.flatten().fill_null(fill_value).to_numpy()
        return cls.of_lengths(values, pc.list_value_length(lists).to_numpy())

    @classmethod
    def of_packed(cls, packed: pa.BinaryArray, dtype: np.dtype) -> Self:
        """Build from a binary array with no nulls, where each row holds packed `dtype` values."""
        values = np.frombuffer(b"".join(as_objects(packed)), dtype)
        return cls.of_lengths(
            values, pc.binary_length(packed).to_numpy() // values.itemsize
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.of_lengths(self.values[shifts + np.arange(len(shifts))], lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Keep the values where `mask` is true, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `weights`, which has one entry per value."""
        totals = np.zeros((len(self.offsets) - 1, *weights.shape[1:]), weights.dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_packed(self, dtype: np.dtype) -> pa.BinaryArray:
        return pa.array(
            [row.astype(dtype).tobytes() for row in self.rows()], pa.binary()
        )


def apply_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, values: Column
) -> Column:
    """Apply `func` to the `values` column as an Arrow UDF, one small slice at a time.

    Values must be non-null strings, bytes, arrays, or structs whose first field is one of those.
    Slicing makes task memory depend on the largest value rather than the session's batch size.
    Individual values are never split.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        # Release memory because the Python worker is reused and may sit idle between tasks.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but this flag stops the optimizer from re-evaluating it per use.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(values)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split `values` into contiguous slices of about a million bytes or elements each."""
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_nested(payload.type) else pc.binary_length
    )
    return (
        values[row_range] for row_range in slice_ranges(length_fn(payload).to_numpy())
    )


def slice_ranges(sizes: np.ndarray) -> Iterator[slice]:
    """Return contiguous row ranges whose `sizes` sum to about a million each."""
    slice_ids = np.cumsum(sizes, dtype=np.int64) // _SLICE_SIZE
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return starmap(slice, pairwise([*starts, len(sizes)]))


def to_valid_utf8(column: str | Column = "text") -> Column:
    """Sanitize text for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_bytes(column).cast("string"))


def text_bytes(column: str | Column = "text") -> Column:
    """Return a text column's raw bytes. Null becomes empty, even in a `NullType` column."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in count() if (name := f"_{prefix}_{i}") not in existing_names
    )
