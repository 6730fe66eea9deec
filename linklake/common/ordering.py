"""Compute order-dependent columns without moving an entire table or hot key into one task.

Both utilities split the sorted rows into evenly sized ranges, compute values within each range,
and then adjust for the other ranges. The adjustment needs only one or two rows per range,
regardless of the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linklake.common.salting import SKEW_SAMPLE_FRACTION, compute_salt_counts
from linklake.common.scratch import (
    MaterializedResult,
    checkpoint,
    checkpoint_counted,
    materialize_counted,
)

_RANGE_COL = "_range"
_KEY_COL = "_key"
_INDEX_COL = "_index"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    after: int = 0,
    as_table: bool = False,
    is_small: bool = False,
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, ordered by `order_cols`, from `after + 1`.

    Set `as_table` to materialize as Parquet instead of a checkpoint, so that downstream joins have
    accurate size statistics. Set `is_small` to use a single range for input known to be small.
    """
    indexed_df = (
        (df.coalesce(1) if is_small else df.repartitionByRange(*order_cols))
        .sortWithinPartitions(*order_cols)
        .withColumn(_INDEX_COL, F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK))
    )
    materialize_fn = materialize_counted if as_table else checkpoint_counted
    ranges_df, has_multiple_ranges = _materialize_ranges(indexed_df, materialize_fn)
    sizes = (
        dict(ranges_df.groupBy(_RANGE_COL).count().collect())
        if has_multiple_ranges
        else {}
    )
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=after + 1
    )
    range_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE_COL}]"
    )
    return ranges_df.withColumn(output_col, range_offset + F.col(_INDEX_COL)).drop(
        _RANGE_COL, _INDEX_COL
    )


@dataclass(frozen=True)
class RangePartitionedWindow:
    """An ordered window per key that range-partitions hot keys across tasks.

    `order` must uniquely identify each row within a key.
    """

    ranges: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    split_keys: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> Self:
        """Build a window, range-partitioning hot keys and recording their hashes.

        Every other key stays in a single range, so its rows are shuffled only for the window.
        """
        checkpointed_df = checkpoint(df)
        unsplit_df = checkpointed_df.withColumn(_RANGE_COL, F.lit(0))
        hot_keys = list(
            compute_salt_counts(checkpointed_df, list(keys), SKEW_SAMPLE_FRACTION)
        )
        if not hot_keys:
            return cls(unsplit_df, keys, order_cols, [])
        is_hot = F.xxhash64(*keys).isin(*hot_keys)
        partitioned_df = checkpointed_df.where(is_hot).repartitionByRange(
            *keys, *order_cols
        )
        ranges_df, has_multiple_ranges = _materialize_ranges(
            partitioned_df, checkpoint_counted
        )
        return cls(
            unsplit_df.where(~is_hot).union(ranges_df),
            keys,
            order_cols,
            hot_keys if has_multiple_ranges else [],
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.ranges.drop(_RANGE_COL)

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Subsequent annotations see only the matching rows."""
        return replace(self, ranges=self.ranges.where(condition))

    def annotate(
        self,
        *,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        position: str | None = None,
    ) -> Self:
        """Add lag, lead and row number columns within each key.

        `previous` and `following` map new column names to expressions. Each column gets the nearest
        non-null value of its expression before or after the current row, respectively. `position`
        names a 1-based row number column.
        """
        previous, following = previous or {}, following or {}
        before, after = _window_frames([_RANGE_COL, *self.keys], self.order)
        local_exprs = {
            name: F.last(value, True).over(before) for name, value in previous.items()
        }
        local_exprs |= {
            name: F.last(value, True).over(after) for name, value in following.items()
        }
        if position:
            local_exprs[position] = F.count("*").over(before) + 1
        annotated_df = self.ranges.withColumns(local_exprs)
        if not self.split_keys:
            return replace(self, ranges=annotated_df)

        global_exprs = {
            name: F.coalesce(name, f"_outside.{name}")
            for name in (*previous, *following)
        }
        if position:
            global_exprs[position] = F.col(position) + F.coalesce(
                "_outside._rows_before", F.lit(0)
            )
        boundaries_df = F.broadcast(self._from_other_ranges(previous, following))
        joined_df = annotated_df.select("*", self._key()).join(
            boundaries_df, [_RANGE_COL, _KEY_COL], "left"
        )
        return replace(
            self,
            ranges=joined_df.withColumns(global_exprs).select(annotated_df.columns),
        )

    def _from_other_ranges(
        self, previous: Mapping[str, Column], following: Mapping[str, Column]
    ) -> DataFrame:
        """Compute each range's row offset and boundary values from the split key's other ranges.

        Neither split keys nor ranges outnumber the partitions, which bounds the size of the result.
        """

        def sort_key_if_not_null(value: Column) -> Column:
            return F.when(value.isNotNull(), F.struct(*self.order))

        summaries_df = (
            self.ranges.where(F.xxhash64(*self.keys).isin(*self.split_keys))
            .groupBy(_RANGE_COL, *self.keys)
            .agg(
                F.count("*").alias("_rows"),
                *(
                    F.max_by(value, sort_key_if_not_null(value)).alias(name)
                    for name, value in previous.items()
                ),
                *(
                    F.min_by(value, sort_key_if_not_null(value)).alias(name)
                    for name, value in following.items()
                ),
            )
        )
        before, after = _window_frames(self.keys, [_RANGE_COL])
        boundary_values = F.struct(
            F.sum("_rows").over(before).alias("_rows_before"),
            *(F.last(name, True).over(before).alias(name) for name in previous),
            *(F.last(name, True).over(after).alias(name) for name in following),
        )
        return summaries_df.select(
            _RANGE_COL, self._key(), boundary_values.alias("_outside")
        )

    def _key(self) -> Column:
        """Pack the keys into a struct for a null-safe join, matching how windows group nulls."""
        return F.struct(*self.keys).alias(_KEY_COL)


def _materialize_ranges(
    partitioned_df: DataFrame, materialize_fn: Callable[..., MaterializedResult]
) -> tuple[DataFrame, bool]:
    """Return the rows tagged with their range id, and whether there are multiple ranges.

    Range boundaries are sampled and would change on recomputation, so the rows are materialized.
    """
    tagged_df = partitioned_df.withColumn(_RANGE_COL, F.spark_partition_id())
    ranges_df, totals = materialize_fn(tagged_df, last_range=F.max(_RANGE_COL))
    return ranges_df, bool(totals["last_range"])


def _window_frames(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return window frames for the preceding and following rows, each with the nearest row last.

    The second sorts descending because unbounded following frames take quadratic time in Spark.
    """
    base_window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return base_window.orderBy(*order_cols), base_window.orderBy(
        *map(F.desc, order_cols)
    )
