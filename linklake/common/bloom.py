"""A distributed Bloom filter, stored as a table so that it need not fit on one machine.

This is a split-block filter: a value sets one bit in each 64-bit word of a single block, and each
block is a row. Building takes one aggregation; probing takes one join on uniformly distributed
block indexes.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linklake.common.scratch import materialize
from linklake.common.storage import build_uri

_WORD_COLUMNS = [f"word_{n}" for n in range(8)]
# 12 bits per value gives a false positive rate of about 0.4%.
_VALUES_PER_BLOCK = 42
# A 64 MB filter, sized for 44 million values. More values only raise the false positive rate.
_MAX_BROADCAST_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilterTable:
    """A persisted Bloom filter over a column. The values themselves are not stored."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, df: DataFrame, column: str, path: str) -> Self:
        """Build a filter over `column` and write it to a new `path`."""
        n_blocks = _required_blocks(df)
        n_blocks_expr = F.lit(n_blocks).cast("bigint")
        blocks_df = _build_filter(df, column, n_blocks).withColumn(
            "n_blocks", n_blocks_expr
        )
        return cls(materialize(blocks_df, path), n_blocks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a filter written by `build`."""
        blocks_df = spark.read.parquet(build_uri(path))
        first_block = blocks_df.select("n_blocks").first()
        return cls(blocks_df, first_block.n_blocks if first_block else 1)

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Test distinct values for membership and add the result as the boolean `output_col`.

        False positives are possible; false negatives are not.
        """
        return (
            df.withColumn("block", _block_index(column, self.n_blocks))
            .join(self.blocks, "block", "left")
            .select(
                *df.columns,
                F.coalesce(_might_contain(column), F.lit(False)).alias(output_col),
            )
        )


def bloom_prefilter(table: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter `table` to rows whose `column` value is in `keys_df`, allowing false positives.

    The filter is broadcast to avoid shuffling `table`. Its size is capped regardless of `keys_df`.
    """
    n_blocks = min(_required_blocks(keys_df), _MAX_BROADCAST_BLOCKS)
    blocks_df = F.broadcast(_build_filter(keys_df, column, n_blocks))
    block_matches = _block_index(column, n_blocks) == F.col("block")
    return table.join(blocks_df, block_matches & _might_contain(column), "left_semi")


def _required_blocks(df: DataFrame) -> int:
    return max(1, ceil(df.count() / _VALUES_PER_BLOCK))


def _build_filter(df: DataFrame, column: str, n_blocks: int) -> DataFrame:
    word_exprs = [
        F.bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()
    ]
    return df.groupBy(_block_index(column, n_blocks).alias("block")).agg(*word_exprs)


def _might_contain(column: str) -> Column:
    """Check whether all of the value's bits are set in the joined block."""
    return reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(column).items()
        ),
    )


def _block_index(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), column), F.lit(n_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from six bits of the value's hash."""
    return {
        word: F.expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(`{column}`), {6 * n}) & 63))"
        )
        for n, word in enumerate(_WORD_COLUMNS)
    }
